import numpy as np
import pytest
from pyspark.sql import functions as F

from weblens.llm import vector_search
from weblens.llm.ball_tree import top_inner_products
from weblens.llm.hamming_index import SubstringIndex, encode, fit_rotation, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def made_up_vectors(n=900, dim=16):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, dim))
    points = (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, dim))).astype(np.float32)
    points[10:20] = points[9]  # ties
    return points


def rows_of(points):
    odd = [[], None, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return ([(k, p.tolist(), 0) for k, p in enumerate(points)] + [(5000 + k, v, 0) for k, v in enumerate(odd)]
            + [(None, points[0].tolist(), 0), (7, points[7].tolist(), 0)])


@pytest.fixture(params=[1 << 17, 128])
def shard_rows(request, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", request.param)


def test_ball_tree_is_exact(spark, shard_rows):
    points = made_up_vectors()
    whole = np.floor(points.astype(float) * 256)
    want = []
    for q in range(0, len(points), 9):
        scores = whole @ whole[q]
        scores[q] = -np.inf
        order = np.lexsort((np.arange(len(points)), -scores))[:5]
        want += [(q, rank, int(k), int(scores[k])) for rank, k in enumerate(order, 1)]
    got = top_inner_products(spark.createDataFrame(rows_of(points), SCHEMA), F.col("id") % 9 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_hamming_index_finds_most_neighbours(spark, shard_rows):
    points = made_up_vectors()
    table = spark.createDataFrame(rows_of(points) + [(9000, [0.0] * 16, 0)], SCHEMA)
    got = nearest_vectors(table, F.col("id") % 9 == 0, k=10).collect()
    exact = points.astype(float)
    hits = 0
    for q in range(0, len(points), 9):
        scores = exact @ exact[q]
        own = [r for r in got if r.query_id == q]
        assert [r.rank for r in own] == list(range(1, 11)) and q not in {r.vec_id for r in own}
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own)
        scores[q] = -np.inf
        hits += sum(scores[r.vec_id] >= np.sort(scores)[-10] for r in own)
    assert hits >= 0.9 * len(got)


def test_substring_index_finds_every_code_in_the_radius():
    points = made_up_vectors(500).astype(float)
    codes = encode(points, fit_rotation(points, bits=32))
    index = SubstringIndex(codes)
    for radius in (0, 3, 9, 20, 32):
        distance = np.bitwise_count(codes ^ codes[3]).sum(axis=1)
        assert index.within(codes[3], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [3.0, 4.0], 0), (2, [1.0], 0)], SCHEMA)
    for search in (top_inner_products, nearest_vectors):
        assert [(r.query_id, r.vec_id) for r in search(table, F.col("id") == 0).collect()] == [(0, 1)]
        assert search(table.limit(0), F.col("id") == 0).count() == 0
