"""Unique users and session durations of any span of days, from one small stored summary for each day.

A summary holds a HyperLogLog sketch of the day's users and a KLL sketch of
its session durations. Sketches merge, so a span is answered from its days'
summaries alone, and a user who came on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.plans import storage

# Sketch sizes: a standard error of 0.8 % for users, and ranks of durations within 0.4 %.
USERS_LG_K = 14
DURATIONS_K = 1000


def daily_summaries(silver: DataFrame, sessions: DataFrame) -> DataFrame:
    """(date, events, users, sessions, durations): counts and sketches of each day."""
    events = silver.groupBy("date").agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", USERS_LG_K).alias("users"))
    lengths = sessions.groupBy("date").agg(F.count(F.lit(1)).alias("sessions"), F.kll_sketch_agg_double(
        "session_duration_sec", DURATIONS_K).alias("durations"))
    return events.join(lengths, "date")


def store_summaries(summaries: DataFrame, path: str, days: list[str]) -> None:
    """Replace the stored summaries of ``days`` and no others."""
    storage.replace_days(summaries, path, ["date"], days)


def period_figures(spark: SparkSession, path: str) -> DataFrame:
    """Figures of every span between two stored days, both included, from the summaries at ``path``."""
    days = spark.read.parquet(path)
    ends = days.select(F.col("date").alias("to_date"))
    starts = days.select(F.col("date").alias("from_date"))
    # Days are few: spans are pairs of them, and each takes in the summaries between its ends.
    spans = starts.join(ends, F.col("from_date") <= F.col("to_date"))
    within = spans.join(days, F.col("date").between(F.col("from_date"), F.col("to_date")))
    merged = within.groupBy("from_date", "to_date").agg(
        F.sum("events").alias("events"), F.sum("sessions").alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_estimate"),
        F.kll_merge_agg_double("durations", DURATIONS_K).alias("_d"))
    return merged.select("from_date", "to_date", "events", "sessions", "users_estimate", *[
        F.kll_sketch_get_quantile_double("_d", F.lit(q)).alias(name) for name, q in (("p50_sec", 0.5), ("p90_sec", 0.9))])
