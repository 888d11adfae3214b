"""The daily web-log job: raw lines → bad lines, quarantine, silver, gold, views, report.

Layout below ``out_root`` (every table partitioned by processing day):

    bad_lines/day=D/               lines that are not one JSON object
    quarantine/day=D/_error=R/     rejected rows under their first failing check
    silver/date=D/                 clean events, one per (user_id, ts, path)
    gold_events/date=D/            silver + gap, boundary flag, session index and id (+ time slice)
    sessions/date=D/               one row per session
    views/<name>/day=D/            the daily gold views
    line_counts/day=D/             lines by outcome, for the report
    erased_users/                  users that no run may bring back
    reports/D-reporte.md           the Markdown report

The raw lines are read and classified once per run into a staging table (a
lineage cut in the shared output folder). Every table is then written once
for all requested days, so the number of Spark jobs does not grow with the
days. Each of them is replaced as a whole: a rerun leaves no stale rows (also
not quarantine reasons that are now empty) and never touches other days.
Running days together or one at a time writes the same tables.

Run from the command line:

    python -m weblens.plans.daily_job (--drops <folder of day folders> | --lines <weblog_lines.parquet>) \\
        --out <folder> [--day 2025-11-03 ...] [--timeout 30]
"""

from __future__ import annotations

import argparse
import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.config import PipelineConfig
from weblens.operators import cleaning, metrics, quality, report, sessions as sess
from weblens.operators.erasure import without_users
from weblens.plans import storage
from weblens.session import cut_lineage, prepare
from weblens.sources.landing import count_ndjson_drops, read_lines, read_ndjson_drops

COUNT_COLUMNS = ("day", "bronze", "bad", "quarantined", "duplicates", "silver", "sessions", "purchases")


def output_paths(out_root: str) -> dict[str, str]:
    r = out_root.rstrip("/")
    return {k: f"{r}/{k}" for k in
            ("bad_lines", "quarantine", "silver", "gold_events", "sessions", "views", "line_counts", "erased_users", "reports", "_staging")}


def _days(lines: DataFrame, days) -> list[str]:
    if days is not None:
        return sorted({str(d) for d in days})
    # One row per processing day: a short list.
    return sorted(str(r["day"]) for r in lines.select("day").distinct().collect())


def run(spark: SparkSession, lines: DataFrame, out_root: str, days=None,
        config: PipelineConfig = PipelineConfig(), run_ts: float | None = None,
        batch_id: int | None = None, source: str = "weblog_lines") -> DataFrame:
    """Run the daily job for ``days`` (default: every day in ``lines``).

    Returns one row per requested day with the counts of COUNT_COLUMNS.
    """
    prepare(spark)
    paths = output_paths(out_root)
    days = _days(lines, days)
    run_ts = time.time() if run_ts is None else run_ts
    batch_id = int(run_ts * 1000) if batch_id is None else batch_id
    if not days:
        return spark.createDataFrame([], f"day date, {' bigint, '.join(COUNT_COLUMNS[1:])} bigint")
    stage = f"{paths['_staging']}/{uuid.uuid4().hex}"
    wanted = lines.where(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    cl = cleaning.classify(wanted, config, ingest_ts=run_ts, batch_id=batch_id)
    keep_raw = ~F.col("_status").isin(cleaning.STATUS_VALID)
    staged_cols = [c for c in cl.columns if not c.endswith("_raw") or c == "raw_line"]
    staged = cl.where(F.col("_status") != cleaning.STATUS_BLANK).withColumn(
        "raw_line", F.when(keep_raw, F.col("raw_line"))).select(*staged_cols)
    staged.write.parquet(f"{stage}/classified")
    cl = spark.read.schema(staged.schema).parquet(f"{stage}/classified")
    if storage.exists(spark, paths["erased_users"]):
        cl = cut_lineage(without_users(cl, spark.read.parquet(paths["erased_users"])))

    storage.replace_days(cleaning.bad_lines(cl), paths["bad_lines"], ["day"], days)
    storage.replace_days(cleaning.quarantine_rows(cl), paths["quarantine"], ["day", "_error"], days)
    silver = cleaning.clean_events(cl, keep=config.dedup_keep)
    storage.replace_days(silver, paths["silver"], ["date"], days)
    silver = storage.read_days(spark, paths["silver"], "date", days, silver.schema)
    wanted_days = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")
    counted = wanted_days.join(quality.day_counts(cl, silver), "day", "left").join(
        cleaning.event_counts(cl), "day", "left").na.fill(0)
    counted = counted.select("day", "bronze", "bad", "quarantined", (F.col("valid") - F.col("events")).alias("duplicates"), "silver")
    storage.replace_days(counted.drop("silver"), paths["line_counts"], ["day"], days)
    storage.remove_own(spark, stage)
    figures = reissue(spark, out_root, days, config, run_ts, source)
    return storage.read_days(spark, paths["line_counts"], "day", days, counted.drop("silver").schema).join(
        figures.select("day", F.col("events").alias("silver"), "sessions", "purchases"), "day").select(*COUNT_COLUMNS)


def reissue(spark: SparkSession, out_root: str, days: list[str], config: PipelineConfig = PipelineConfig(),
            run_ts: float | None = None, source: str = "weblog_lines") -> DataFrame:
    """Write gold events, sessions, views and reports of ``days`` anew from the stored silver events.

    Returns the headline figures of these days as stored.
    """
    paths = output_paths(out_root)
    silver = storage.read_days(spark, paths["silver"], "date", days, spark.read.parquet(paths["silver"]).schema)
    gold = sess.sessionize(silver, config, split_at_midnight=True)
    storage.replace_days(gold, paths["gold_events"], ["date"], days)
    gold = storage.read_days(spark, paths["gold_events"], "date", days, gold.schema)
    sessions = sess.sessions(gold, config, split_at_midnight=True)
    storage.replace_days(sessions, paths["sessions"], ["date"], days)
    sessions = storage.read_days(spark, paths["sessions"], "date", days, sessions.schema)
    wanted = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")
    views = {}
    for name, view in metrics.gold_views(silver, sessions, wanted, config).items():
        storage.replace_days(view, f"{paths['views']}/{name}", ["day"], days)
        views[name] = storage.read_days(spark, f"{paths['views']}/{name}", "day", days, view.schema)
    counts = spark.read.parquet(paths["line_counts"]).join(
        views["daily_kpis"].select("day", F.col("events").alias("silver")), "day")
    generated = dt.datetime.fromtimestamp(time.time() if run_ts is None else run_ts, dt.timezone.utc).isoformat()
    text = report.report_markdown(
        wanted, views["daily_kpis"], views["top_paths"], views["device_usage"], views["funnel"],
        quality.coverage(counts), generated, source, paths["silver"], paths["sessions"])
    name = F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit(report_name("")))
    storage.write_text_files(text.select(name.alias("name"), "markdown"), paths["reports"],
                             f"{paths['_staging']}/{uuid.uuid4().hex}")
    return views["daily_kpis"]


def report_name(day: str) -> str:
    return f"{day}-reporte.md"


def run_drops(spark: SparkSession, drop_root: str, out_root: str, days=None,
              config: PipelineConfig = PipelineConfig(), run_ts: float | None = None) -> DataFrame:
    """Run the daily job over the NDJSON files in ``<drop_root>/<day>/`` (default: every day folder).

    Returns the counts of ``run`` with the number of files read and the name
    of the day's report. A day without a folder is an error.
    """
    prepare(spark)
    days = sorted({str(d) for d in days}) if days is not None else storage.day_folders(spark, drop_root)
    files = count_ndjson_drops(spark, drop_root, days)
    counts = run(spark, read_ndjson_drops(spark, drop_root, days), out_root, days, config, run_ts, source=drop_root)
    name = F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit(report_name("")))
    return counts.join(files, "day", "left").select(
        "day", F.coalesce("files", F.lit(0)).alias("files"), name.alias("report_file"), *COUNT_COLUMNS[1:])


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = ap.add_mutually_exclusive_group(required=True)
    source.add_argument("--drops", help="folder with a folder of NDJSON files for each day")
    source.add_argument("--lines", help="Parquet table of landed lines")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--day", action="append", help="processing day YYYY-MM-DD (repeatable)")
    ap.add_argument("--timeout", type=float, default=30.0, help="session timeout in minutes")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("weblens-daily").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{args.out.rstrip('/')}/_checkpoints")
    cfg = PipelineConfig(session_timeout_min=args.timeout)
    if args.drops:
        out = run_drops(spark, args.drops, args.out, args.day, cfg)
    else:
        out = run(spark, read_lines(spark, args.lines, args.day), args.out, args.day, cfg)
    out.orderBy("day").show(truncate=False)


if __name__ == "__main__":
    main()
