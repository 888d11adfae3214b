"""Incremental ingestion of landed files with Structured Streaming.

The landing area is read as a file stream of line tables (the schema of
``weblens.sources.landing.LINE_SCHEMA``); every new file is processed
once, tracked by the checkpoint. Each micro-batch is classified like the
batch job, its bad lines and quarantine rows are written to folders named
by the micro-batch id (a replayed batch overwrites its own output), and its
clean rows are merged into the silver table by natural key with landing
order deciding, so the final tables do not depend on how files are grouped
into micro-batches or on where the stream was stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.config import PipelineConfig
from weblens.operators import cleaning
from weblens.plans import storage, upsert
from weblens.session import prepare
from weblens.sources.landing import LINE_SCHEMA


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed line files (Parquet, LINE_SCHEMA)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _unseen(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The rows whose line no earlier micro-batch has stored below ``path``: loaders send lines again."""
    spark = rows.sparkSession
    if not storage.exists(spark, path):
        return rows
    stored = spark.read.schema("file_path string, line_no long, batch_id long").parquet(path).where(F.col("batch_id") < batch_id)
    return rows.join(stored.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti").select(*rows.columns)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str,
                 config: PipelineConfig = PipelineConfig()) -> None:
    """Process one micro-batch: bad lines, quarantine, silver upsert."""
    out = out_root.rstrip("/")
    cl = cleaning.classify(batch, config, ingest_ts=None, batch_id=batch_id).persist()
    try:
        _unseen(cleaning.bad_lines(cl), f"{out}/bad_lines", batch_id).write.mode("overwrite").parquet(f"{out}/bad_lines/batch_id={batch_id}")
        (_unseen(cleaning.quarantine_rows(cl), f"{out}/quarantine", batch_id).write.mode("overwrite").partitionBy("_error")
         .parquet(f"{out}/quarantine/batch_id={batch_id}"))
        upsert.merge_silver_rows(spark, f"{out}/silver", cleaning.clean_events(cl, config.dedup_keep), config)
    finally:
        cl.unpersist()


def start_ingest(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
                 config: PipelineConfig = PipelineConfig(), max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when caught up."""
    prepare(spark)
    stream = landing_stream(spark, landing_dir, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out_root, config))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
