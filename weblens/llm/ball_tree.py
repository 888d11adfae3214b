"""Exact top-k search by inner product with a ball tree in every shard.

A shard's vectors are split in halves along their widest direction until few
are left. Each node keeps its centre c and radius r; no vector q·x in it
exceeds q·c + |q| r. A query visits leaves in order of that bound and stops
when the bound falls below the k-th best score it has, which it carries from
shard to shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.tables import store
from weblens.llm.vector_search import merge_best, search_blocks, usable_vectors

LEAF_ROWS = 256
# Sums of integer products below this are exact in double precision.
EXACT = float(1 << 53)


class BallTree:
    """Balls around ever smaller parts of ``points``; ``levels`` hold (centres, radii), ``leaves`` the row numbers."""

    def __init__(self, points: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        nodes = [np.arange(len(points))]
        while True:
            centres = np.stack([points[n].mean(axis=0) for n in nodes])
            radii = np.array([np.sqrt(((points[n] - c) ** 2).sum(axis=1).max()) for n, c in zip(nodes, centres)])
            self.levels.append((centres, radii))
            if len(nodes[0]) <= LEAF_ROWS:
                break
            nodes = [half for n in nodes for half in self._split(points, n)]
        self.leaves = [np.sort(n) for n in nodes]

    @staticmethod
    def _split(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two halves of ``rows``, divided between two far points."""
        own = points[rows]
        a = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
        b = own[((own - a) ** 2).sum(axis=1).argmax()]
        order = np.argpartition(own @ (a - b), len(rows) // 2)
        return rows[order[len(rows) // 2 :]], rows[order[: len(rows) // 2]]

    def bounds(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Upper bounds of each query's scores in each leaf; -inf where a node above rules the leaf out."""
        length = np.sqrt((queries**2).sum(axis=1))[:, None]
        open_nodes = np.ones((len(queries), 1), bool)
        for depth, (centres, radii) in enumerate(self.levels):
            if depth:
                open_nodes = np.repeat(open_nodes, 2, axis=1)
            bound = queries @ centres.T + length * radii
            bound += 1e-9 * (np.abs(bound) + length * radii)  # above any rounding
            open_nodes &= bound >= floors[:, None]
        return np.where(open_nodes, bound, -np.inf)


def search_tree(k: int, ids: np.ndarray, points: np.ndarray, asked: np.ndarray, queries: np.ndarray,
                floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best integer inner products of each query at or above its floor, its own row left out."""
    exact = np.abs(points).max() * np.abs(queries).max() * points.shape[1] < EXACT
    tree = BallTree(points)
    bounds = tree.bounds(queries, floors)
    order = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), k), -np.inf)
    rows = np.full((len(queries), k), len(points))
    for step in range(len(tree.leaves)):
        leaf = order[:, step]
        least = np.maximum(scores[:, -1], floors)
        going = (bounds[np.arange(len(queries)), leaf] >= least) & (bounds[np.arange(len(queries)), leaf] > -np.inf)
        if not going.any():
            break
        for number in np.unique(leaf[going]):
            at = np.flatnonzero(going & (leaf == number))
            inside = tree.leaves[number]
            if exact:
                found = queries[at] @ points[inside].T
            else:
                found = np.einsum("ij,kj->ik", queries[at].astype(np.int64), points[inside].astype(np.int64)).astype(float)
            found[asked[at][:, None] == ids[inside]] = -np.inf
            # Only what reaches a query's k-th score, ties included, has to be sorted in.
            better = (found >= least[at][:, None]).sum(axis=1)
            at, found = at[better > 0], found[better > 0]
            if len(at):
                width = int(better.max())
                if width < len(inside):
                    best = np.argpartition(-found, width - 1, axis=1)[:, :width]
                    found, inside = np.take_along_axis(found, best, 1), inside[best]
                scores[at], rows[at] = merge_best((scores[at], rows[at]), found, inside, k)
    q, place = np.nonzero(scores > -np.inf)
    return q, rows[q, place], scores[q, place].astype(np.int64)


def top_inner_products(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest integer inner products, exactly.

    Every component x counts as floor(scale * x). ``is_query`` is a condition
    on ``id``; candidates are all rows but the query's own. Ties go to the
    smaller vec_id, and queries with fewer candidates return them all.
    Vectors that are null, empty, or hold a null, NaN or infinite component
    take no part, nor do rows without an id; vectors are compared with
    vectors of their length only. Of rows that share an id the smallest
    vector counts. An empty table gives an empty result. Scores are exact up
    to 2**53.
    """
    vectors = usable_vectors(table, id_column, vector_column)
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    vectors = store(vectors, "whole_vectors")

    def search(*block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return search_tree(k, *block)

    return search_blocks(vectors, is_query, k, search, "long", share_floor=True)
