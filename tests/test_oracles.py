"""Web-log jobs against their reference SQL, on the small and the dirty tables."""

import os

import pytest

from tests.oracle import compare
from weblens import catalog
from weblens.operators import weblog_sql

JOBS = [
    "bronze_events", "bad_lines", "normalized_events", "quarantine_rows", "clean_events",
    "first_wins_clean_events", "sessionized_events", "sessions", "session_funnel_flags",
    "session_purchases", "users_stats", "top_paths", "top_paths_per_day", "device_usage",
    "device_share", "sessions_per_day", "funnel", "funnel_by_day", "funnel_by_device", "daily_kpis",
    "kpi_deltas", "user_daily_activity", "coverage", "quarantine_summary", "reconcile_counts",
    "late_event_lag", "freshness_check", "landing_alerts", "session_paths", "sessions_across_midnight",
    "session_conversion_by_referrer", "bot_traffic_share", "weekly_kpis", "page_transitions", "user_retention",
    "audience_kpis", "unusual_file_sizes",
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, tables, job):
    d = os.path.join(data_dir, tables) if tables != "odd" else os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(d):
        pytest.skip(f"{d} missing")
    sql = getattr(weblog_sql, job.upper() + "_SQL")
    problems = compare(getattr(catalog, job)(spark, d), sql, d)
    assert not problems, "\n".join(problems)
