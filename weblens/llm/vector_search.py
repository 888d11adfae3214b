"""Searching vectors in blocks: shards of candidates meet blocks of queries, and the best results are merged."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.tables import store

# Most vectors that one task holds of the candidates and of the queries.
SHARD_ROWS = 131_072
QUERY_ROWS = 16_384

# search(candidate ids, candidates, query ids, queries, floors) -> positions of queries and candidates, scores
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector, dim) of the vectors that have components, all of them finite.

    Of rows that share an id the smallest vector stays. Rows without an id
    take no part.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size(vector) > 0) & finite)
    return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector"))


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def search_blocks(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str,
                  share_floor: bool) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates of every query by ``search``.

    ``vectors`` (id, vector, dim) is a stored table. Candidates are dealt
    into shards and queries into blocks; each shard meets each block in one
    task, which gets SHARD_ROWS and QUERY_ROWS vectors or so, so memory stays
    bounded and no vector is compared with one of another length. With
    ``share_floor`` every query is searched in one shard first, and the other
    shards start from the k-th best score found there.
    """
    spark = vectors.sparkSession
    tasks = 2 * spark.sparkContext.defaultParallelism
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(1, -(-n // SHARD_ROWS))
    blocks = max(1, -(-n_queries // QUERY_ROWS), min(-(-tasks // shards), -(-n_queries // 64)))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    candidates = vectors.select("id", "vector", "dim", shard.cast("int").alias("shard"),
                                F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = vectors.where(is_query).select("id", "vector", "dim", block.cast("int").alias("block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return schema.empty_table()
        order = pc.sort_indices(left.column("id"))
        left = left.take(order)
        ids, asked = left.column("id").to_numpy(), right.column("id").to_numpy()
        q, c, scores = search(ids, as_matrix(left.column("vector")), asked, as_matrix(right.column("vector")),
                              right.column("floor").to_numpy())
        return pa.table([asked[q], ids[c], scores], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()),
                        ("score", pa.int64() if score_type == "long" else pa.float64())])

    def meet(asked: DataFrame) -> DataFrame:
        keys = ["dim", "shard", "block"]
        asked = asked.toDF(*asked.columns)  # columns of its own, as both sides come from one table
        return candidates.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
            run, f"query_id long, vec_id long, score {score_type}")

    every = F.sequence(F.lit(0), F.lit(shards - 1))
    nothing = F.lit(float("-inf")).alias("floor")
    if share_floor and shards > 1:
        home = F.pmod(F.col("id"), F.lit(shards)).cast("int")
        first = store(meet(queries.select("*", home.alias("shard"), nothing)), "first_shard")
        floors = first.groupBy("query_id").agg(F.min("score").cast("double").alias("worst"), F.count("*").alias("n"))
        asked = queries.join(floors, queries["id"] == floors["query_id"], "left").select(
            *queries.columns, F.when(F.col("n") >= k, F.col("worst")).otherwise(float("-inf")).alias("floor"),
            F.explode(F.array_remove(every, home)).alias("shard"))
        found = first.union(meet(asked))
    else:
        found = meet(queries.select("*", F.explode(every).alias("shard"), nothing))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def merge_best(held: tuple[np.ndarray, np.ndarray], scores: np.ndarray, positions: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each row in ``held`` (scores, positions) and the new ones; ties go to the smaller position."""
    scores = np.concatenate([held[0], scores], axis=1)
    positions = np.concatenate([held[1], np.broadcast_to(positions, (len(scores), positions.shape[-1]))], axis=1)
    order = np.lexsort((positions, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(positions, order, 1)
