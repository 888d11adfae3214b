import os

import numpy as np
import pytest

from weblens.llm import toxicity
from weblens.llm.queries import toxic_documents
from weblens.llm.toxicity import fit, score_toxicity, subword_rows, train

# Made-up texts for the test: harmless words, and the same with a made-up insult among them.
WORDS = "the river runs past old houses and green fields where people walk every summer evening with their dogs".split()


def _texts(n, insult=None):
    rng = np.random.default_rng(n)
    texts = []
    for _ in range(n):
        words = list(rng.choice(WORDS, 60))
        if insult:
            words[int(rng.integers(60))] = words[int(rng.integers(60))] = insult
        texts.append(" ".join(words))
    return texts


def test_subwords_are_those_of_a_plain_loop():
    text = " ab cde fghijk é "
    data, _ = toxicity._joined([text.strip()])
    found = sorted(subword_rows(data, len(data))[1].tolist())
    plain = [k for n in toxicity.SUBWORDS for k in range(len(text) - n + 1) if " " not in text[k + 1 : k + n - 1]]
    assert found == sorted(plain)


def test_long_texts_score_the_same_in_blocks(monkeypatch):
    classifier = fit(_texts(60) + _texts(61, "snorgle"), np.repeat([0, 1], [60, 61]))
    texts = [*_texts(5), *_texts(6, "snorgle"), "", " ".join(_texts(40, "snorgle"))]
    whole = classifier.probabilities(texts)
    monkeypatch.setattr(toxicity, "BLOCK", 37)
    assert np.allclose(whole, classifier.probabilities(texts))
    assert np.allclose(whole, [classifier.probabilities([t])[0] for t in texts])


def test_unseen_misspellings_are_found():
    classifier = fit(_texts(300) + _texts(301, "snorgle"), np.repeat([0, 1], [300, 301]))
    assert (classifier.probabilities(_texts(50)) < 0.5).all()
    for spelling in ("snorgle", "snorgles", "snorrgle", "snorgl"):
        assert (classifier.probabilities(_texts(51, spelling)) > 0.5).mean() > 0.9, spelling


def test_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    found = toxic_documents(spark, folder)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = found.join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id").where("held_out").toPandas()
    order = rows["score"].rank().to_numpy()
    toxic = rows["toxic"].to_numpy() == 1
    area = (order[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum()
    assert area > 0.9
    assert rows["predicted"][~toxic].mean() < 0.06
    assert found.count() == spark.read.parquet(os.path.join(folder, "documents.parquet")).count()


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, 0.5), (2, "", 0.5), (3, "12 !", 0.5), (4, "such a snorgle " * 60_000, 0.5), (5, "x", 0.5), (5, "x", 0.5)],
        "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(1, 1), (5, None), (4, 0)], "doc_id long, toxic int")
    assert train(docs, labels) is None
    found = score_toxicity(docs, None)
    assert found.columns == ["doc_id", "text", "toxicity"] and {r.toxicity for r in found.collect()} == {0.0}
    classifier = fit(["fine words", "snorgle"], np.array([0, 1]))
    scores = [r.toxicity for r in score_toxicity(docs, classifier).collect()]
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5] and all(0 <= s <= 1 for s in scores)
    assert score_toxicity(docs.limit(0), classifier).count() == 0
    with pytest.raises(Exception):
        score_toxicity(docs, classifier, "missing").collect()


def test_training_takes_copies_once_and_both_classes_up_to_the_limit(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_CLASS", 5)
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: sorted(zip(toxic.tolist(), texts)))
    rows = [(k, "Same") for k in range(500)] + [(500 + k, f"text {k}") for k in range(20)] + [(900, "y" * 7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k >= 510)) for k, _ in rows], "doc_id long, toxic int")
    sample = train(docs, labels)
    assert [t for t, _ in sample] == [0] * 5 + [1] * 5 and len(set(sample)) == 10
