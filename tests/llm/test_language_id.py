import os

import pytest
from pyspark.sql import functions as F

from weblens.llm import language_id
from weblens.llm.language_id import predict_language, train


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    network = train(docs.where("doc_id % 4 <> 0"))
    found = predict_language(docs.where("doc_id % 4 = 0"), network).select("lang", "lang_pred", "lang_score").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_odd_texts_and_no_labels(spark):
    rows = [(None, "en", 1), ("", "en", 2), ("12 . !", "en", 3), ("the cat " * 30_000, None, 4), ("é", None, 5), ("é", None, 5)]
    docs = spark.createDataFrame(rows, "text string, lang string, lang_score int")
    assert train(docs) is None
    assert {r.lang_pred for r in predict_language(docs, None).collect()} == {"und"}
    labelled = spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze sass auf", "de")], "text string, lang string")
    found = predict_language(docs, train(labelled))
    assert found.columns == ["text", "lang", "lang_pred", "lang_score"]
    got = [r.lang_pred for r in found.collect()]
    assert got[:4] == ["und"] * 3 + ["en"] and got[4] == got[5] != "und"
    assert predict_language(docs.limit(0), train(labelled)).count() == 0
    with pytest.raises(Exception):
        predict_language(docs, None, "missing").collect()


def test_copies_count_as_one_text(spark, monkeypatch):
    texts = spark.createDataFrame([(f"text number {k}",) for k in range(20)], "text string").orderBy(F.xxhash64("text"))
    texts = [r.text for r in texts.collect()]
    # Sorted by hash, the copies of the first text come before all others.
    rows = [(texts[0], "en")] * 1000 + [(t, "en") for t in texts[1:]] + [(texts[0], "de")]
    monkeypatch.setattr(language_id, "fit", lambda pieces, labels: sorted(zip(labels, pieces)))
    sample = train(spark.createDataFrame(rows, "text string, lang string"))
    whole = [(lang, piece.decode()) for lang, piece in sample if piece.startswith(b"text")]
    assert whole == [("de", texts[0]), *(("en", t) for t in sorted(texts))]
