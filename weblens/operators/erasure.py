"""Which stored rows belong to users who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lines_naming(rows: DataFrame, keys: list[str], line: Column, users: DataFrame) -> DataFrame:
    """The ``keys`` of rows whose ``line`` contains any user_id of ``users``, in any case.

    Every piece of a line that is as long as some id meets the ids in an
    equi-join, so the work does not grow with lines times ids.
    """
    # One number for each length that ids have.
    lengths = [r[0] for r in users.select(F.length("user_id")).distinct().collect() if r[0]]
    if not lengths:
        return rows.select(*keys).limit(0)
    text = F.col("_text")

    def pieces(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    every = F.array_distinct(F.flatten(F.array(*map(pieces, lengths))))
    found = rows.select(*keys, F.lower(line).alias("_text")).where("_text is not null").select(*keys, F.explode(every).alias("user_id"))
    return found.join(users.select("user_id").distinct(), "user_id", "left_semi").select(*keys).distinct()


def without_users(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Classified lines that neither come from ``users`` nor, if they were rejected, name them."""
    keys = ["file_path", "line_no"]
    rejected = classified.where(F.col("raw_line").isNotNull())
    named = lines_naming(rejected, keys, F.col("raw_line"), users)
    kept = classified.join(users.select("user_id").distinct(), "user_id", "left_anti").select(*classified.columns)
    return kept.join(named, keys, "left_anti").select(*classified.columns)
