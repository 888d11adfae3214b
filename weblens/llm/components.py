"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Alternates two rewrites until the edges no longer change: larger
    neighbours of a node are hung on its smallest neighbour, then smaller
    ones are. Each is an aggregate that combines before the shuffle and an
    equi-join, so a node with very many edges is never gathered in one task,
    and every pass is stored. Edges with a null end and loops are ignored.
    """
    edges = store(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "edges")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(nearest, "a").selectExpr("b a", "m b").distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(smallest, "a").where("b <> m").selectExpr("b a", "m b")
        edges = store(hung.union(smallest.selectExpr("a", "m b")).distinct(), "edges")
        last, state = state, _state(edges)
        if state == last:
            roots = edges.select(F.col("b").alias("a")).distinct()
            return edges.union(roots.selectExpr("a", "a b")).selectExpr("a node", "b component")


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges, to see whether a pass changed them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
