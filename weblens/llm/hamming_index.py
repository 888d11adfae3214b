"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors into codes whose bits balance
well. Codes are cut into substrings, and each substring has an index of its
own. Two codes within Hamming distance R must agree in some substring up to
R // substrings bits, so looking up all values that near finds every code
within R. Those are then ranked by the inner product of the float vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.tables import store
from weblens.llm.vector_search import search_blocks, usable_vectors

# Vectors, at most, on which the rotation and the radius are fitted.
SAMPLE_ROWS = 10_000
# Bits of a substring; each has an index of 2**SUBSTRING lists.
SUBSTRING = 8
CODE_BITS = 128
# Share of the sample's true neighbours that the radius must cover.
COVER = 0.98

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def fit_rotation(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = 20) -> np.ndarray:
    """Directions whose signs are the bits, learned by iterative quantization.

    Each run starts from a random rotation and alternates between taking
    signs and rotating the vectors towards them; runs are added until there
    are ``bits`` directions.
    """
    rng = np.random.default_rng(5)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    found = []
    while sum(r.shape[1] for r in found) < bits:
        rotation = np.linalg.qr(rng.normal(size=(unit.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(unit.T @ np.where(unit @ rotation >= 0, 1.0, -1.0))
            rotation = u @ v
        found.append(rotation)
    return np.concatenate(found, axis=1)[:, :bits]


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Codes as bytes: one column for each substring."""
    return np.packbits(vectors @ rotation >= 0, axis=1)


def fit_radius(sample: np.ndarray, rotation: np.ndarray, k: int) -> int:
    """Smallest Hamming radius that holds COVER of the ``k`` true neighbours within the sample."""
    queries = sample[:: max(1, len(sample) // 256)]
    scores = queries @ sample.T
    near = np.argsort(-scores, axis=1)[:, 1 : k + 1]
    codes = encode(sample, rotation)
    own = encode(queries, rotation)
    distances = np.bitwise_count(own[:, None] ^ codes[near]).sum(axis=2)
    return int(np.quantile(distances, COVER, method="higher")) if distances.size else rotation.shape[1]


class SubstringIndex:
    """For each substring the rows of ``codes`` sorted by its value, and where each value begins."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable").T.astype(np.int32)
        self.starts = np.stack([np.concatenate([[0], np.cumsum(np.bincount(c, minlength=256))]) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code lies within ``radius`` of ``code``."""
        seen = np.zeros(len(self.codes), bool)
        reach = radius // len(code)
        for k, value in enumerate(code):
            rows, starts = self.rows[k], self.starts[k]
            hit = np.flatnonzero(_DISTANCE[value] <= reach)
            for a, b in zip(starts[hit].tolist(), starts[hit + 1].tolist()):
                seen[rows[a:b]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def search_index(k: int, rotation: np.ndarray, radius: int, ids: np.ndarray, points: np.ndarray, asked: np.ndarray,
                 queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query among those in the radius, which grows where it holds fewer."""
    index = SubstringIndex(encode(points, rotation))
    out = []
    for number, (query, code) in enumerate(zip(queries, encode(queries, rotation))):
        reach = radius
        while True:
            rows = index.within(code, reach)
            rows = rows[ids[rows] != asked[number]]
            if len(rows) >= k or reach >= rotation.shape[1]:
                break
            reach += SUBSTRING
        scores = points[rows] @ query
        if len(rows) > k:
            best = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[best], scores[best]
        order = np.lexsort((rows, -scores))[:k]
        out.append((np.full(len(order), number), rows[order], scores[order]))
    q, c, scores = (np.concatenate(x) for x in zip(*out))
    return q, c, scores


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest found, by inner product in double precision.

    ``is_query`` is a condition on ``id``; all rows but the query's own are
    indexed as candidates. Rotation and radius are fitted on at most
    SAMPLE_ROWS vectors of the commonest length. A query gets ``k`` results
    whenever there are so many candidates; ties go to the smaller vec_id.
    Vectors that are null, empty, all zero, or hold a null, NaN or infinite
    component take no part, nor do rows without an id; vectors are compared
    with vectors of their length only. Of rows that share an id the smallest
    vector counts. An empty table gives an empty result.
    """
    vectors = usable_vectors(table, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    vectors = store(vectors, "vectors")
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("dim", "vector").toPandas()
    fitted = {}
    for dim, rows in sample.groupby("dim"):
        points = np.stack(rows["vector"].to_numpy())
        rotation = fit_rotation(points)
        fitted[dim] = rotation, fit_radius(points, rotation, k)

    def search(ids: np.ndarray, points: np.ndarray, *rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dim = points.shape[1]
        rotation, radius = fitted.get(dim) or (fit_rotation(points[:SAMPLE_ROWS]), CODE_BITS)
        return search_index(k, rotation, radius, ids, points, *rest)

    return search_blocks(vectors, is_query, k, search, "double", share_floor=False)
