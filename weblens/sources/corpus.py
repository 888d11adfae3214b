"""Readers for the notes corpus: Markdown files as a (file_path, text) table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SITE_DOCS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

SEARCH_QUERIES_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])


def read_site_docs(spark: SparkSession, path: str) -> DataFrame:
    """Notes stored as a Parquet table of (file_path, text, modified_at)."""
    from weblens.sources.landing import spread_small_input

    return spread_small_input(spark.read.schema(SITE_DOCS_SCHEMA).parquet(path))


def read_markdown_tree(spark: SparkSession, root: str) -> DataFrame:
    """Markdown files below ``root`` as (file_path, text, modified_at).

    file_path is relative to the parent of ``root`` and percent-decoded.
    Spark's file listing skips names that start with '_' or '.', so files
    such as '_index.md' are not seen; keep such corpora as a table instead.
    """
    base = root.rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else ""
    df = (
        spark.read.text(base, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.md")
        .select(
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_p"),
            F.col("value").alias("text"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    prefix = parent.lstrip("/")
    rel = F.regexp_replace(F.regexp_replace(F.col("_p"), r"^file:", ""), r"^/*", "")
    if prefix:
        rel = F.regexp_replace(rel, "^" + re.escape(prefix) + "/", "")
    return df.select(rel.alias("file_path"), "text", "modified_at")


def read_search_queries(spark: SparkSession, path: str) -> DataFrame:
    """Logged site-search queries."""
    return spark.read.schema(SEARCH_QUERIES_SCHEMA).parquet(path)
