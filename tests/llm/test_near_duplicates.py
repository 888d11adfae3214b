import random

import pyarrow as pa
from pyspark.sql import functions as F

from weblens.llm import near_duplicates
from weblens.llm.components import connected_components
from weblens.llm.near_duplicates import banding, drop_near_duplicates, near_duplicate_components
from weblens.llm.shingles import shingle_sets, word_hashes


def brute_force(docs, words, percent):
    """Components by comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in docs:
        own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        own = [w for w in own.replace("\t", " ").replace("\n", " ").split(" ") if w]
        sets[doc_id] = {tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_docs():
    """A third near copies of one text, exact copies, unrelated and very short texts."""
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]
    base = rng.choices(vocabulary, k=150)
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "One word"), (4, "one WORD"), (5, "one"), (6, "É x y"), (7, "é x y")]
    for k in range(8, 90):
        own = list(base)
        for _ in range(rng.randrange(6)):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
        docs.append((k, " ".join(own)))
    docs += [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 60)))) for k in range(90, 160)]
    return docs + [(k, docs[95][1].upper()) for k in range(160, 170)]


def test_matches_brute_force(spark):
    docs = made_up_docs()
    for words, percent in ((3, 85), (5, 80)):
        got = near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string"), words, percent / 100)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()}
        assert got == brute_force(docs, words, percent)


def test_groups_of_many_blocks_match_brute_force(spark, monkeypatch):
    docs = made_up_docs()
    for size in (400, 3000):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", size)
        got = near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string"), 3, 0.85)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(docs, 3, 85)


def test_meetings_of_a_large_group_grow_with_its_size(spark, monkeypatch):
    # 2000 sets of 10 shingles in 20 blocks, of which 15 sets are not linked with the others yet.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    members = spark.range(2000).selectExpr(
        "1L cluster", "id", "id class", "10L n_shingles", "binary('') signature", "20 n_blocks", "0 block", "array(0) meets")
    linked = spark.range(15, 2000).selectExpr("id node", "15L component")
    rest = near_duplicates.unsettled(members, linked)
    met = {r.id: (r.block, len(r.meets)) for r in rest.collect()}
    assert len(met) == 2000 and sum(n for _, n in met.values()) == 15 * 21 + 1985
    assert all((met[k][0] == 0) == (k < 15) for k in met)
    assert near_duplicates.unsettled(members, spark.range(2000).selectExpr("id node", "0L component")).isEmpty()


def test_one_document_of_each_group_stays(spark):
    # Columns of the table may be called like those of the steps between.
    rows = [(1, "a b c d e f", 9), (2, "a b c d e f", 8), (2, "a b c d e f", 8), (3, None, 7), (None, "a b c d e f", 6),
            (4, "x", 5), (4, "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").withColumn("_row", F.lit(1)).withColumn("kept", F.lit(2))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, 6), (1, 9), (3, 7), (4, 5)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_bands_rarely_miss_a_pair_at_the_threshold():
    for threshold in (0.5, 0.8, 0.85, 0.95):
        bands, rows = banding(threshold)
        assert (1 - threshold**rows) ** bands <= 1e-6


def test_words_hash_alike_wherever_they_stand():
    texts = pa.array(["Alpha beta", None, "", "beta  alpha\n", "x" * 3_000_000 + " alpha"])
    words, cuts = word_hashes(texts)
    assert cuts.tolist() == [0, 2, 2, 2, 4, 6]
    assert words[0] == words[3] == words[5] and words[1] == words[2] and len(set(words.tolist())) == 3
    assert [len(s) for s in shingle_sets(texts, 2)] == [1, 0, 0, 1, 1]


def test_connected_components_of_a_long_chain_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 300)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(200, 300)]}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
