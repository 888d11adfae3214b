"""Closed sessions from the landing stream.

Events are cleaned and deduplicated (last landed row wins) by an
event-time aggregation per natural key, then grouped into session windows
per (user, UTC day) with the 30-minute gap. Both stateful steps are bounded
by the watermark on ``ts``: a session is emitted once, in append mode, after
the watermark passes its end. Session metrics and funnel results are built
from small per-session aggregates (first occurrences and the ordered step
letters only, not every path).

Session ids need the session's index within its user's day. The sink
numbers each closed session by the count of sessions of the same user and
day stored from earlier micro-batches plus its rank in the current one;
earlier sessions always close first, so the numbering matches the batch
job. Each micro-batch writes its own folder, so a replay overwrites it, with
a folder for each date, so that counting reads only the dates at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.config import PipelineConfig
from weblens.functions.funnel import flags_from_firsts, run_tables, step_index, transition_table
from weblens.functions.hashing import session_id
from weblens.operators.sessions import SESSION_COLUMNS, flag_names
from weblens.session import prepare
from weblens.streaming.dedup import first_arrivals, valid_events
from weblens.streaming.ingest import landing_stream
from weblens.plans import storage


def closed_sessions(events: DataFrame, config: PipelineConfig = PipelineConfig(),
                    lateness: str = "48 hours") -> DataFrame:
    """Streaming sessions (without index and id) from valid events."""
    dedup = first_arrivals(events, lateness, keep="last")
    steps = list(config.funnel_steps)
    k = step_index(F.col("path"), steps)
    gap = f"{int(round(config.session_timeout_min * 60))} seconds"
    g = dedup.groupBy("user_id", "date", F.session_window("ts", gap).alias("_win")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("pageviews"),
        F.min(F.struct("ts", "path", "device")).alias("_first_ev"),
        *[F.min(F.when(F.col("path") == F.lit(s), F.struct("ts", "path"))).alias(f"_f{i}")
          for i, s in enumerate(steps)],
        F.collect_list(F.when(k.isNotNull(), F.struct("ts", "path", k.alias("k")))).alias("_steps"),
    )
    flags = flags_from_firsts([F.col(f"_f{i}") for i in range(len(steps))])
    ordered = F.transform(F.array_sort("_steps"), lambda x: x["k"])
    return g.select(
        "user_id", "date", "start_ts", "end_ts", F.col("pageviews").cast("long").alias("pageviews"),
        F.col("_first_ev.device").alias("device_first"),
        *[f.alias(n) for f, n in zip(flags, flag_names(steps))],
        run_tables(F.array(transition_table(ordered, len(steps)))).alias("purchases_in_session"),
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)).alias("session_duration_sec"),
    )


def number_sessions(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Add session_id to a micro-batch of closed sessions, using earlier batches' sessions."""
    w = Window.partitionBy("user_id", "date").orderBy("start_ts")
    b = batch.withColumn("_rank", F.row_number().over(w))
    idx = F.col("_rank")
    if storage.exists(spark, out_dir):
        # A few dates; only their folders are read. With a declared schema a folder without files reads as
        # empty, and a storage fault stops the stream.
        dates = [r["date"] for r in batch.select("date").distinct().collect()]
        stored = spark.read.schema("user_id string, batch_id int, date date").parquet(out_dir)
        before = stored.where(F.col("date").isin(dates) & (F.col("batch_id") < batch_id)).groupBy(
            "user_id", "date").agg(F.count(F.lit(1)).alias("_before"))
        b = b.join(before, ["user_id", "date"], "left")
        idx = idx + F.coalesce("_before", F.lit(0))
    return b.withColumn("session_id", session_id(F.col("user_id"), F.col("date"), idx)).select(*SESSION_COLUMNS)


def start_sessions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                   config: PipelineConfig = PipelineConfig(), lateness: str = "48 hours",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit closed sessions to ``out_dir/batch_id=N/date=D`` until caught up."""
    prepare(spark)
    events = valid_events(landing_stream(spark, landing_dir, max_files_per_trigger), config)

    def sink(df, bid):
        out = number_sessions(spark, df, bid, out_dir)
        out.write.mode("overwrite").partitionBy("date").parquet(f"{out_dir.rstrip('/')}/batch_id={bid}")

    return (closed_sessions(events, config, lateness).writeStream.outputMode("append")
            .foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
