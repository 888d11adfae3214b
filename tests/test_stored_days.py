"""What happens to stored days afterwards: late events, erased users, and figures of many days from daily summaries."""

import datetime as dt
import math
import os
from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from tests.helpers import DAY, event, lines_df
from weblens import catalog
from weblens.operators import cleaning, quality
from weblens.plans import daily_job, erasure, late_events, periods
from weblens.session import cut_lineage, new_work_dir

NEXT = DAY + dt.timedelta(days=1)


def _lines(spark):
    """Made-up lines of two days: the second day's file brings a late event that joins two sessions of the first."""
    first = [event("2025-11-08T10:00:00Z", "u00000007", "/"), event("2025-11-08T10:50:00Z", "u00000007", "/x"),
             event("2025-11-08T11:00:00Z", "u2", "/"), event("2025-11-08T11:00:00Z", "", "/from/U00000007"), "bad u00000007", "bad"]
    second = [event("2025-11-08T10:25:00Z", "u00000007", "/late"), event("2025-11-09T09:00:00Z", "u2", "/")]
    arrived = dt.datetime(2025, 11, 9, 23, tzinfo=dt.timezone.utc)
    return lines_df(spark, first).union(lines_df(spark, second, NEXT, f"landing/{NEXT}/c/events-00.ndjson", arrived))


def _files(out, table, day):
    folder = f"{daily_job.output_paths(out)[table]}/date={day}"
    return {f: os.path.getmtime(f"{folder}/{f}") for f in os.listdir(folder)}


def test_restated_days(spark):
    out, lines = new_work_dir(spark, "test_restate"), _lines(spark)
    daily_job.run(spark, lines, out, run_ts=1.0)
    other = _files(out, "silver", NEXT)
    classified = cleaning.classify(lines, ingest_ts=0, batch_id=0)
    for _ in range(2):
        found = {r.kpi: (r.day, r.published, r.restated) for r in late_events.restate(classified, out, run_ts=2.0).collect()}
        assert len(found) == 6 and found["events"] == (DAY, 3.0, 4.0) and found["sessions"] == (DAY, 3.0, 2.0)
        stored = spark.read.parquet(f"{out}/views/daily_kpis").where(F.col("day") == F.lit(DAY)).first()
        assert (stored.events, stored.sessions) == (4, 2) and spark.read.parquet(f"{out}/sessions").count() == 3
        assert _files(out, "silver", NEXT) == other
    report = spark.read.text(f"{out}/reports/{DAY}-reporte.md", wholetext=True).first().value
    assert "2 personas hicieron 2 sesiones" in report


def test_erased_users_stay_away(spark):
    out, lines = new_work_dir(spark, "test_erase"), _lines(spark)
    daily_job.run(spark, lines, out, run_ts=1.0)
    other, users = _files(out, "silver", NEXT), spark.createDataFrame([("u00000007",)], "user_id string")
    ids = {r.session_id for r in spark.read.parquet(f"{out}/sessions").where("user_id = 'u2'").collect()}

    def erase():
        rows = erasure.erase_users(spark, out, users, run_ts=2.0).collect()
        return {(r.table_name, r.day): (r.rows_before, r.rows_deleted, r.rows_after) for r in rows}

    assert erase() == {("bad_lines", DAY): (2, 1, 1), ("quarantine", DAY): (1, 1, 0), ("quarantine", NEXT): (1, 1, 0),
                       ("silver", DAY): (3, 2, 1), ("silver", NEXT): (1, 0, 1), ("gold_events", DAY): (3, 2, 1),
                       ("gold_events", NEXT): (1, 0, 1)}
    assert all(deleted == 0 for _, deleted, _ in erase().values())
    assert _files(out, "silver", NEXT) == other
    daily_job.run(spark, lines, out, [str(DAY)], run_ts=3.0)
    for table in ("silver", "gold_events", "sessions", "bad_lines", "quarantine"):
        assert not [r for r in spark.read.parquet(f"{out}/{table}").collect() if "00000007" in str(r)], table
    assert {r.session_id for r in spark.read.parquet(f"{out}/sessions").collect()} == ids
    assert "1 personas hicieron 1 sesiones" in spark.read.text(f"{out}/reports/{DAY}-reporte.md", wholetext=True).first().value


def test_figures_of_any_span(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    path = new_work_dir(spark, "test_periods")
    found = {(r.from_date, r.to_date): r for r in catalog.period_figures_approx(spark, folder, path).collect()}
    sessions = catalog.sessions(spark, folder).select("date", "user_id", "pageviews", "session_duration_sec").collect()
    days = sorted({s.date for s in sessions})
    assert set(found) == set(combinations_with_replacement(days, 2))
    for (start, end), r in found.items():
        own = [s for s in sessions if start <= s.date <= end]
        assert (r.events, r.sessions) == (sum(s.pageviews for s in own), len(own))
        users = len({s.user_id for s in own})
        assert abs(r.users_estimate - users) <= 0.05 * users
        lengths, n = sorted(s.session_duration_sec for s in own), len(own)
        for q, value in ((0.5, r.p50_sec), (0.9, r.p90_sec)):
            ranks = [k for k, length in enumerate(lengths, 1) if length == value]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n
    # A rerun day replaces its summary alone.
    other = {f: os.path.getmtime(f"{path}/date={days[1]}/{f}") for f in os.listdir(f"{path}/date={days[1]}")}
    again = cut_lineage(spark.read.parquet(path).where(F.col("date") == F.lit(days[0])))
    periods.store_summaries(again, path, [str(days[0])])
    assert {f: os.path.getmtime(f"{path}/date={days[1]}/{f}") for f in os.listdir(f"{path}/date={days[1]}")} == other


def test_planted_odd_files(spark):
    """Made-up listing: one collector is always small, and two files differ from what is usual."""
    rows = [(f"{c}/{d}", c, DAY + dt.timedelta(days=d), 0, size + 10 * (d % 3)) for c, size in (("big", 9000), ("small", 90)) for d in range(9)]
    rows += [("big/odd", "big", DAY, 0, 90), ("small/odd", "small", DAY, 0, 9000)]
    files = spark.createDataFrame(rows, "file_path string, collector string, day date, hour int, size_bytes long")
    assert {r.file_path for r in quality.unusual_file_sizes(files).collect()} == {"big/odd", "small/odd"}
    larger = files.withColumn("size_bytes", F.col("size_bytes") * 1000)
    assert {r.file_path for r in quality.unusual_file_sizes(larger).collect()} == {"big/odd", "small/odd"}
