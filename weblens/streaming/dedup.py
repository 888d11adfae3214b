"""Streaming deduplication of clean events keeping the first arrival.

An event-time aggregation per natural key (user_id, ts, path) keeps the row
with the smallest landing order (arrived_at, file_path, line_no). The
watermark on ``ts`` bounds the state: a key is emitted once, in append
mode, when the watermark passes its timestamp, and its state is dropped.
Rows later than the allowed lateness are ignored, as a watermark does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.config import PipelineConfig
from weblens.operators import cleaning
from weblens.session import prepare
from weblens.streaming.ingest import landing_stream

CLEAN_COLUMNS = ("user_id", "ts", "path", "referrer", "device", "date")


def valid_events(lines: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Valid, in-day normalized events of a (streaming) line table, with landing order."""
    cl = cleaning.classify(lines, config, ingest_ts=0, batch_id=0)
    return cl.where(F.col("_status") == cleaning.STATUS_VALID).select(
        "user_id", "ts", "path", "referrer", "device", F.col("day").alias("date"),
        "arrived_at", "file_path", "line_no")


def first_arrivals(events: DataFrame, lateness: str = "48 hours", keep: str = "first") -> DataFrame:
    """One row per (user_id, ts, path): the first (or last) landed, once the watermark passes."""
    order = F.struct("arrived_at", "file_path", "line_no")
    payload = F.struct("referrer", "device")
    pick = F.min_by(payload, order) if keep == "first" else F.max_by(payload, order)
    return (events.withWatermark("ts", lateness)
            .groupBy("user_id", "ts", "path", "date")
            .agg(pick.alias("_w"))
            .select("user_id", "ts", "path", "_w.referrer", "_w.device", "date"))


def start_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                config: PipelineConfig = PipelineConfig(), lateness: str = "48 hours",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write first arrivals to a Parquet sink (exactly once) until caught up."""
    prepare(spark)
    events = valid_events(landing_stream(spark, landing_dir, max_files_per_trigger), config)
    return (first_arrivals(events, lateness).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir))
