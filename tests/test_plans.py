"""Physical plans: shuffles from clean rows to sessions, no Python in the web-log path."""

import os
import re

from weblens import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(df, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return plan.count("Exchange hashpartitioning"), plan


def test_no_python_in_weblog_jobs(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    for job in ("sessions", "funnel", "users_stats", "coverage", "quarantine_rows"):
        plan = _plan(getattr(catalog, job)(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan, job


def test_event_shuffles_to_sessions(spark, data_dir):
    """Events cross the network twice: dedup (hash of the event key) and the (user, day, slice) window.

    The roll-up moves session segments only.
    """
    from weblens.operators import cleaning, sessions
    from weblens.sources.landing import read_lines

    lines = read_lines(spark, os.path.join(data_dir, "sf0.001", "weblog_lines.parquet"))
    silver = cleaning.clean_events(cleaning.classify(lines, ingest_ts=0, batch_id=0))
    n, plan = _exchanges(sessions.sessions(sessions.sessionize(silver)), spark)
    assert "hashpartitioning(day" in plan, plan
    assert "_chunk" in plan
    # Dedup, slice window and roll-up. No day is busy enough to be cut, so the lines are read once.
    assert n <= 3 and "Join" not in plan and plan.count("FileScan") == 1, plan


def test_filters_reach_the_scan(spark, data_dir):
    from weblens.sources.landing import read_lines

    df = read_lines(spark, os.path.join(data_dir, "sf0.001", "weblog_lines.parquet"), days=["2025-11-03"])
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(day), EqualTo(day" in plan, plan


def test_notes_are_parsed_in_one_pass(spark, data_dir):
    """Header fields are added to the scanned notes without a join, so no text is shuffled for them."""
    plan = _plan(catalog._pub(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("FileScan") == 1 and plan.count("ArrowEvalPython") == 1 and "Join" not in plan, plan


def test_classifying_lines_stays_compiled(spark, data_dir):
    """The JVM never compiles methods above 8000 bytes, so larger ones would run slowly for every line."""
    from weblens.operators import cleaning

    classified = cleaning.classify(spark.read.parquet(os.path.join(data_dir, "sf0.001", "weblog_lines.parquet")))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", classified._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) <= 8000, sizes


def test_daily_report_reads_stored_steps(spark, data_dir):
    """Lines are parsed once for all parts of the report, not again for each of them."""
    plan = _plan(catalog.daily_report_markdown(spark, os.path.join(data_dir, "sf0.001")))
    assert "weblog_lines.parquet" not in plan and "parse_json" not in plan, plan
