"""Readers for the landing area: raw page-view lines and the file listing.

Schemas are declared, never inferred. Every reader returns the same line
table shape, ``LINE_SCHEMA``, so the cleaning stages do not care whether
lines came from a table or from NDJSON files on disk.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

LANDING_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("collector", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])


# A table with fewer splits a core is small: its splits may lie in few row groups.
SPLITS_PER_CORE = 2


def _days_filter(df: DataFrame, days: Iterable | None) -> DataFrame:
    if days is None:
        return df
    days = [str(d) for d in days]
    return df.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    Parsing lines is CPU-bound, and a small table stored as one Parquet row
    group fills a single split, however finely its file is cut. A large table
    already has many more splits than cores, so it is returned untouched and
    never shuffled here.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < SPLITS_PER_CORE * cores:
        return df.repartition(cores)
    return df


def read_lines(spark: SparkSession, path: str, days: Iterable | None = None) -> DataFrame:
    """Landed lines stored as a Parquet table (one row per physical line).

    ``days`` restricts the read to those processing days; the filter reaches
    the Parquet scan.
    """
    df = spark.read.schema(LINE_SCHEMA).parquet(path)
    return spread_small_input(_days_filter(df, days))


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Listing of the landing area, one row per landed file."""
    return spark.read.schema(LANDING_FILES_SCHEMA).parquet(path)


_DROP_DAY = r"/(\d{4}-\d{2}-\d{2})/[^/]*(/[^/]*)?$"


def _day_of(path: Column) -> Column:
    return F.to_date(F.regexp_extract(path, _DROP_DAY, 1))


def read_ndjson_drops(spark: SparkSession, root: str, days: Iterable[str]) -> DataFrame:
    """Raw NDJSON drop files under ``<root>/<day>/...`` as a line table.

    Only the requested day folders are listed; a missing one is an error.
    Only a newline ends a line. Undecodable bytes become U+FFFD. ``line_no``
    is the 1-based position of the line in its file: its place in the part of
    the file that one task reads, plus the lines of all parts before, which
    come from a summary with one row per part. So a file's lines are never
    sorted. ``arrived_at`` is the file's modification time.
    """
    paths = [f"{root.rstrip('/')}/{d}" for d in days]
    raw = (
        spark.read.text(paths, recursiveFileLookup=True, pathGlobFilter="*.ndjson", lineSep="\n")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_fp"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    before = Window.partitionBy("_fp").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = raw.groupBy("_fp", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "_fp", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    fp = F.url_decode(F.replace(F.col("_fp"), F.lit("+"), F.lit("%2B")))
    return raw.join(parts, ["_fp", "_block"]).select(
        F.xxhash64("_fp", "_block", "_pos").alias("line_id"),
        fp.alias("file_path"),
        _day_of(fp).alias("day"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        F.make_valid_utf8("line").alias("line"),
        "arrived_at",
    )


def count_ndjson_drops(spark: SparkSession, root: str, days: Iterable[str]) -> DataFrame:
    """(day, files): drop files in each day folder, empty ones included; no file is opened."""
    paths = [f"{root.rstrip('/')}/{d}" for d in days]
    listed = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True, pathGlobFilter="*.ndjson")
    return listed.groupBy(_day_of(F.col("path")).alias("day")).agg(F.count(F.lit(1)).alias("files"))
