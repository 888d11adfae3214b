"""Merge landed batches into a stored silver table by natural key.

Each batch (for instance one landed file) is cleaned against its own
processing day and merged into the table's touched day partitions: a new
key is inserted, an existing key keeps the row that landed last. Because
rows carry their landing order, merging is order-independent and replaying
a batch changes nothing. A touched day that is stored already goes through a
staging folder before it replaces the live partition; a new one is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.config import PipelineConfig
from weblens.operators import cleaning
from weblens.plans import storage
from weblens.session import new_work_dir


def merge_batch(spark: SparkSession, table: str, batch_lines: DataFrame,
                config: PipelineConfig = PipelineConfig(), ingest_ts=None, batch_id=None) -> list[str]:
    """Clean ``batch_lines`` and merge them into the silver table at ``table``.

    Returns the touched days.
    """
    cl = cleaning.classify(batch_lines, config, ingest_ts=ingest_ts, batch_id=batch_id)
    incoming = cleaning.clean_events(cl, keep=config.dedup_keep)
    return merge_silver_rows(spark, table, incoming, config)


def merge_landed(spark: SparkSession, table: str, lines: DataFrame,
                 config: PipelineConfig = PipelineConfig(), ingest_ts=None) -> None:
    """Merge many landed files into the silver table at ``table``, in landing order.

    The lines are read and classified once. The files that landed on one
    date are merged together, so a touched day is rewritten once for each
    landing date and not once for each file.
    """
    staged = new_work_dir(spark, "landed_events")
    valid = cleaning.classify(lines, config, ingest_ts=ingest_ts).where(F.col("_status") == cleaning.STATUS_VALID)
    valid = valid.drop("raw_line", *[f"{f}_raw" for f in cleaning.EVENT_FIELDS])
    valid.withColumn("landed", F.to_date("arrived_at")).write.partitionBy("landed").parquet(staged)
    events = spark.read.schema(valid.schema.add("landed", "date")).parquet(staged)
    # One row for each date on which files landed.
    dates = [r["landed"] for r in events.select("landed").distinct().orderBy("landed").collect()]
    for i, landed in enumerate(dates):
        group = events.where(F.col("landed").eqNullSafe(F.lit(landed))).withColumn("_batch_id", F.lit(i).cast("long"))
        merge_silver_rows(spark, table, cleaning.clean_events(group, keep=config.dedup_keep), config)


def merge_silver_rows(spark: SparkSession, table: str, incoming: DataFrame,
                      config: PipelineConfig = PipelineConfig()) -> list[str]:
    """Merge already-clean silver rows into ``table``, day by touched day."""
    incoming = incoming.cache()
    try:
        # The touched days: a handful per batch.
        days = sorted(str(r["date"]) for r in incoming.select("date").distinct().collect())
        staging = f"{table.rstrip('/')}_staging"
        for d in days:
            storage.recover_partition(spark, table, "date", d, staging)
            new = incoming.where(F.col("date") == F.lit(d).cast("date"))
            old = storage.read_partition(spark, table, "date", d, schema=new.drop("date").schema)
            if old is None:
                # Nothing stored can be lost, and merging again completes a day that was half written.
                storage.replace_partition(new, table, "date", d)
            else:
                merged = cleaning.merge_silver(old, new, keep=config.dedup_keep)
                storage.staged_replace(spark, merged, table, "date", d, staging)
    finally:
        incoming.unpersist()
    return days


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)
