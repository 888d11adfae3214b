"""The stored daily job: reruns replace whole days and nothing else."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.helpers import ARRIVED, event, lines_df
from weblens.plans import daily_job
from weblens.session import new_work_dir
from weblens.sources.landing import read_lines


def test_rerun_replaces_only_requested_days(spark, data_dir):
    lines = read_lines(spark, os.path.join(data_dir, "sf0.001", "weblog_lines.parquet"))
    out = new_work_dir(spark, "test_daily")
    days = ["2025-11-03", "2025-11-04"]
    first = {r.day.isoformat(): r for r in daily_job.run(spark, lines, out, days, run_ts=1.0).collect()}
    for r in first.values():
        assert r.bronze == r.quarantined + r.duplicates + r.silver
    paths = daily_job.output_paths(out)
    before_other = sorted(os.listdir(os.path.join(paths["silver"].replace("file:", ""), "date=2025-11-04")))
    # Rerun one day with its lines removed: the day's outputs become empty.
    empty = lines.where(F.col("day") != "2025-11-03")
    again = daily_job.run(spark, empty, out, ["2025-11-03"], run_ts=2.0).first()
    assert (again.bronze, again.silver, again.quarantined) == (0, 0, 0)
    silver = spark.read.parquet(paths["silver"])
    assert silver.where("date = '2025-11-03'").count() == 0
    assert silver.where("date = '2025-11-04'").count() == first["2025-11-04"].silver
    assert spark.read.parquet(paths["quarantine"]).where("day = '2025-11-03'").count() == 0
    after_other = sorted(os.listdir(os.path.join(paths["silver"].replace("file:", ""), "date=2025-11-04")))
    assert before_other == after_other


def test_jobs_do_not_grow_with_the_days(spark, data_dir):
    """Seven days take about as many Spark jobs as one, and give the same tables as runs day by day."""
    lines = read_lines(spark, os.path.join(data_dir, "sf0.001", "weblog_lines.parquet"))
    days = [f"2025-11-{d:02d}" for d in range(3, 10)]
    together, apart = new_work_dir(spark, "test_daily"), new_work_dir(spark, "test_daily")
    jobs = {}
    for out, runs in ((together, [days]), (apart, [[d] for d in days[:2]])):
        for run in runs:
            spark.sparkContext.setJobGroup(f"{out}-{run[0]}", "daily job")
            daily_job.run(spark, lines, out, run, run_ts=1.0)
            jobs[len(run)] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{out}-{run[0]}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[7] <= 1.3 * jobs[1], jobs
    views = [f"views/{v}" for v in ("users_stats", "top_paths", "device_usage", "sessions_per_day", "funnel", "daily_kpis")]
    for table in ["bad_lines", "quarantine", "silver", "gold_events", "sessions", "line_counts", *views]:
        one, other = (spark.read.parquet(f"{out}/{table}") for out in (together, apart))
        day = "date" if "date" in one.columns else "day"
        one = one.where(F.col(day) <= days[1])
        assert sorted(map(repr, one.select(*other.columns).collect())) == sorted(map(repr, other.collect())), table


def test_daily_counts_match_sql(spark, data_dir):
    from tests.oracle import compare
    from weblens import catalog
    from weblens.operators import weblog_sql

    d = os.path.join(data_dir, "odd")
    problems = compare(catalog.daily_weblog_job(spark, d), weblog_sql.DAILY_WEBLOG_JOB_SQL, d)
    assert not problems, "\n".join(problems)


def test_upsert_is_idempotent_and_recovers(spark, data_dir):
    from weblens.operators import cleaning
    from weblens.plans import storage, upsert

    lines = read_lines(spark, os.path.join(data_dir, "sf0.001", "weblog_lines.parquet"))
    table = new_work_dir(spark, "test_upsert") + "/silver"
    files = [r.file_path for r in lines.select("file_path").distinct().orderBy("file_path").collect()][:3]
    for f in files:
        upsert.merge_batch(spark, table, lines.where(F.col("file_path") == f), ingest_ts=0, batch_id=0)
    first = spark.read.parquet(table).count()
    upsert.merge_batch(spark, table, lines.where(F.col("file_path") == files[0]), ingest_ts=0, batch_id=0)
    assert spark.read.parquet(table).count() == first
    # An interrupted swap: a complete staged copy exists and the live day is gone.
    day = spark.read.parquet(table).select("date").first()[0].isoformat()
    live = storage.read_partition(spark, table, "date", day)
    n_day = live.count()
    live.drop("date").write.mode("overwrite").parquet(storage.partition_path(table + "_staging", "date", day))
    spark.createDataFrame([], live.drop("date").schema).write.mode("overwrite").parquet(
        storage.partition_path(table, "date", day))
    assert storage.recover_partition(spark, table, "date", day, table + "_staging")
    assert storage.read_partition(spark, table, "date", day).count() == n_day
    clean = cleaning.clean_events(cleaning.classify(lines.where(F.col("file_path").isin(files)), ingest_ts=0, batch_id=0))
    assert spark.read.parquet(table).count() == clean.count() == first


def test_files_merged_by_landing_date_and_replayed(spark):
    """An event sent again the next morning replaces the earlier row; merging all files again changes nothing."""
    from weblens.plans import upsert

    t = "2025-11-08T10:00:00Z"
    early = lines_df(spark, [event(t, "u1", "/a", device="mobile"), event(t, "u2", "/b"), "not json"])
    late = lines_df(spark, [event(t, "u1", "/a", device="tablet")], file_path="landing/2025-11-08/col-001/events-00.ndjson",
                    arrived=ARRIVED + dt.timedelta(hours=6))
    lines = late.unionByName(early)
    table = new_work_dir(spark, "test_landed") + "/silver"
    for _ in range(2):
        upsert.merge_landed(spark, table, lines, ingest_ts=0)
        got = {(r.user_id, r.path, r.device) for r in spark.read.parquet(table).collect()}
        assert got == {("u1", "/a", "tablet"), ("u2", "/b", "desktop")}
        assert spark.read.parquet(table).count() == 2


def test_only_a_stored_day_goes_through_staging(spark, monkeypatch):
    from weblens.plans import storage, upsert

    staged, replace = [], storage.staged_replace
    monkeypatch.setattr(storage, "staged_replace", lambda *a: (staged.append(a[4]), replace(*a)))
    table = new_work_dir(spark, "test_new_days") + "/silver"
    schema = "user_id string, ts long, path string, device string, _arrived_at long, _file_path string, _line_no long, date date"
    for arrived, device, day in ((1, "mobile", "2025-11-08"), (2, "tablet", "2025-11-08"), (2, "tablet", "2025-11-09")):
        rows = spark.createDataFrame([("u1", 1, "/", device, arrived, "f", 1, dt.date.fromisoformat(day))], schema)
        upsert.merge_silver_rows(spark, table, rows)
    assert staged == ["2025-11-08"]
    assert sorted((str(r.date), r.device) for r in spark.read.parquet(table).collect()) == [
        ("2025-11-08", "tablet"), ("2025-11-09", "tablet")]
