"""Stored intermediate tables, size-checked joins and Arrow helpers shared by the operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.session import new_work_dir

# Largest side, in bytes, that a join may send to every executor.
BROADCAST_BYTES = 32 << 20

# Rows go to Python in batches of about this size. A task holds several copies of a batch, in the JVM and in Python,
# and neither gives the memory back while its process lives.
BATCH_BYTES = 4 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    A table that several later steps read is computed once, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_stored(large: DataFrame, stored: DataFrame, on: str | list[str], how: str, row_bytes: Column) -> DataFrame:
    """Join ``large`` with a stored table, broadcasting the latter only if it is small.

    ``row_bytes`` tells what a row of ``stored`` takes. Beyond
    BROADCAST_BYTES in all, both sides are shuffled by ``on``.
    """
    if (stored.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        stored = F.broadcast(stored)
    return large.join(stored, on, how)


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` with batches of at most BATCH_BYTES, or a longer row alone.

    Spark reads the limit from the session when the rows are computed, so it is set there; a lower one stays.
    """
    spark = rows.sparkSession
    if _bytes(spark.conf.get(_BATCH_CONF)) > BATCH_BYTES:
        spark.conf.set(_BATCH_CONF, BATCH_BYTES)
    return rows.mapInArrow(run, schema)


def _bytes(size: str) -> int:
    """A size as Spark's settings write it, such as 64m or 67108864b, in bytes."""
    number, unit = re.fullmatch(r"\s*(\d+)\s*([kmgtp]?)b?\s*", size.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def row_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes``; a longer text comes alone."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of equal ``keys`` from batches that are sorted by them; one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
