"""Bring events that landed in a later day's files back into the day they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.config import PipelineConfig
from weblens.functions.timestamps import utc_date
from weblens.operators import cleaning, metrics, sessions as sess
from weblens.plans import storage
from weblens.plans.daily_job import output_paths, reissue
from weblens.session import cut_lineage


def silver_with_late_events(classified: DataFrame, keep: str = "last") -> DataFrame:
    """Silver in which a complete event that landed late joins the day of its timestamp, if that day has lines.

    Events dated after their processing day stay out.
    """
    days = classified.select(F.col("day").alias("_date")).distinct()
    complete = classified.where(F.col("_status").isin(cleaning.STATUS_VALID, cleaning.STATUS_OUTSIDE))
    due = complete.withColumn("_date", utc_date(F.col("ts"))).where(F.col("_date") <= F.col("day"))
    return cleaning.clean_events(due.join(days, "_date", "left_semi").withColumns(
        {"day": F.col("_date"), "_status": F.lit(cleaning.STATUS_VALID)}), keep)


def _replace_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def recover(classified: DataFrame, out_root: str, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Rewrite silver and gold events below ``out_root`` for days that gain rows; other days stay as they are.

    Returns each day's rows before and after, and its sessions and purchases
    after. Running it again stores and returns the same. ``classified`` is
    read several times, so pass a stored table.
    """
    silver = cut_lineage(silver_with_late_events(classified, config.dedup_keep))
    gold = cut_lineage(sess.sessionize(silver, config, split_at_midnight=True))
    sessions = sess.sessions(gold, config, split_at_midnight=True).groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions_after"), F.sum("purchases_in_session").cast("long").alias("purchases_after"))

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias(name))

    counts = classified.select("day").distinct()
    for table in (rows(cleaning.clean_events(classified, config.dedup_keep), "silver_before"),
                  rows(silver, "silver_after"), sessions):
        counts = counts.join(table, "day", "left")
    counts = cut_lineage(counts.na.fill(0).select(
        "day", "silver_before", (F.col("silver_after") - F.col("silver_before")).alias("recovered"), "silver_after",
        "sessions_after", "purchases_after"))
    gained = counts.where("recovered > 0").select(F.col("day").alias("date"))
    paths = output_paths(out_root)
    _replace_days(silver.join(gained, "date", "left_semi"), paths["silver"])
    _replace_days(gold.join(gained, "date", "left_semi"), paths["gold_events"])
    return counts


def restate(classified: DataFrame, out_root: str, config: PipelineConfig = PipelineConfig(),
            run_ts: float | None = None) -> DataFrame:
    """Issue every day anew that late events changed: events, sessions, views and report below ``out_root``.

    A late copy changes a day even if it only replaces a referrer or device.
    Returns (day, kpi, published, restated) for the changed days, where
    published is the figure without late events. Other days' files stay as
    they are, and running it again stores and returns the same.
    """
    spark = classified.sparkSession
    before = cut_lineage(cleaning.clean_events(classified, config.dedup_keep))
    after = cut_lineage(silver_with_late_events(classified, config.dedup_keep))
    columns = ["user_id", "ts", "path", "referrer", "device", "date"]
    # Late events only add or replace rows, so a changed day has rows that it did not have before.
    changed = cut_lineage(after.select(*columns).exceptAll(before.select(*columns)).select(F.col("date").alias("day")).distinct())
    days = sorted(str(r["day"]) for r in changed.collect())
    if not days:
        return spark.createDataFrame([], "day date, kpi string, published double, restated double")
    mine = F.col("date").isin([F.lit(d).cast("date") for d in days])
    storage.replace_days(after.where(mine), output_paths(out_root)["silver"], ["date"], days)
    restated = reissue(spark, out_root, days, config, run_ts)
    old = before.where(mine)
    published = metrics.daily_kpis(old, sess.sessions(sess.sessionize(old, config), config), changed)

    def long(kpis: DataFrame, name: str) -> DataFrame:
        return kpis.select("day", *[F.col(c).cast("double") for c in metrics.KPI_COLUMNS]).unpivot(
            "day", list(metrics.KPI_COLUMNS), "kpi", name)

    return long(published, "published").join(long(restated, "restated"), ["day", "kpi"])
