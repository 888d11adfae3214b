"""Bronze parsing, quarantine and deduplication on small hand-made lines."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import DAY, event, lines_df
from weblens.operators import cleaning


def _classified(spark, texts, **kw):
    return cleaning.classify(lines_df(spark, texts, **kw), ingest_ts=0, batch_id=0)


def test_cleaning_demo(spark):
    texts = [
        event("2025-11-08T10:00:00Z", " U1 ", " / ", "Google", "Mobile"),
        event("2025-11-08T10:05:00Z", "u1", "/productos", "direct", "desktop"),
        event("2025-11-08T10:05:00Z", "u1", "/productos", "direct", "desktop"),
        event("2025-11-08T10:40:00Z", "u2", "contacto", "(not set)", "tablet"),
        event("2025-11-09T01:00:00Z", "u3", "/carrito", "facebook", "MOBILE"),
        event(None, "u4", "/x", "??", "unknown"),
        event("2025-11-08T12:00:00Z", "", "/y?utm=1", "site.com", "desktop"),
        # The same event sent twice with different devices: the later line wins.
        event("2025-11-08T11:00:00Z", "u5", "/", "direct", "desktop"),
        event("2025-11-08T11:00:00Z", "U5", "/", "direct", "tablet"),
    ]
    cl = _classified(spark, texts)
    silver = {(r.user_id, r.path): r.device for r in cleaning.clean_events(cl).collect()}
    assert silver == {("u1", "/"): "mobile", ("u1", "/productos"): "desktop", ("u5", "/"): "tablet"}
    first = {(r.user_id, r.path): r.device for r in cleaning.clean_events(cl, keep="first").collect()}
    assert first[("u5", "/")] == "desktop"
    q = sorted((r.line_no, r._error) for r in cleaning.quarantine_rows(cl).collect())
    assert q == [(4, "referrer"), (5, "outside_day"), (6, "ts"), (7, "user_id")]


def test_bad_lines_and_blank_lines(spark):
    texts = ["", "   \t", "null", "12", "[{}]", "{'a':1}", '{"a":1} x', '"text"', "plain text",
             '{"ts": "2025-11-08T10:00:00Z"', "{}", event("2025-11-08T10:00:00Z", "u1", "/"),
             '{"a":1},"weblens:end-of-line"']
    cl = _classified(spark, texts)
    bad = sorted(r.line_no for r in cleaning.bad_lines(cl).collect())
    assert bad == [3, 4, 5, 6, 7, 8, 9, 10, 13]
    bronze = sorted(r.line_no for r in cleaning.bronze_events(cl).collect())
    assert bronze == [11, 12]
    q = {r.line_no: r._error for r in cleaning.quarantine_rows(cl).collect()}
    assert q == {11: "ts"}


def test_field_types_and_repeated_keys(spark):
    texts = [
        '{"ts":"2025-11-08T10:00:00Z","user_id":7,"path":"/","referrer":"direct","device":"mobile"}',
        '{"ts":"2025-11-08T10:00:00Z","user_id":"u1","path":"/","referrer":"direct",'
        '"device":"mobile","device":"tablet"}',
        '{"ts":"2025-11-08T10:00:00Z","user_id":"u\\u00d1","path":"/A","referrer":"direct",'
        '"device":"desktop","ctx":{"a":[1,2]}}',
    ]
    cl = _classified(spark, texts)
    bronze = {r.line_no: r for r in cleaning.bronze_events(cl).collect()}
    assert bronze[1].user_id is None
    assert bronze[2].device == "tablet"
    assert bronze[3].user_id == "uÑ"
    q = {r.line_no: r._error for r in cleaning.quarantine_rows(cl).collect()}
    assert q == {1: "user_id"}


def test_loader_copies_count_once(spark):
    texts = [event("2025-11-08T10:00:00Z", "u1", "/"), "oops"]
    df = lines_df(spark, texts)
    doubled = df.unionByName(df)
    cl = cleaning.classify(doubled, ingest_ts=0, batch_id=0)
    assert cleaning.bronze_events(cl).count() == 1
    assert cleaning.bad_lines(cl).count() == 1
    counts = {r._status: r["count"] for r in cleaning.line_status_counts(cl).collect()}
    assert counts == {"valid": 1, "invalid_json": 1}


def test_day_bounds(spark):
    texts = [event("2025-11-08T00:00:00Z", "u1", "/a"), event("2025-11-09T00:00:00Z", "u1", "/b"),
             event("2025-11-07T23:59:59.999999Z", "u1", "/c")]
    cl = _classified(spark, texts)
    assert [r.path for r in cleaning.clean_events(cl).collect()] == ["/a"]
    silver = cleaning.clean_events(cl).first()
    assert silver.date == DAY and silver.ts == dt.datetime(2025, 11, 8, 0, 0)
    assert cl.where(F.col("_status") == "outside_day").count() == 2


def test_size_bounds_alerts(spark):
    import datetime as dt

    from weblens.operators import quality

    files = spark.createDataFrame(
        [("landing/2025-11-08/col-000/events-00.ndjson", "col-000", DAY, 0, 10, dt.datetime(2025, 11, 8, 1)),
         ("landing/2025-11-08/col-000/events-01.ndjson", "col-000", DAY, 1, 0, dt.datetime(2025, 11, 8, 2)),
         ("landing/2025-11-08/col-000/events-02.ndjson", "col-000", DAY, 2, 99999, dt.datetime(2025, 11, 8, 3))],
        "file_path string, collector string, day date, hour int, size_bytes bigint, landed_at timestamp")
    lines = lines_df(spark, ["123456789"])
    counts = spark.createDataFrame([(DAY, 1, 0, 0, 1, 1)],
                                   "day date, bronze bigint, bad bigint, quarantined bigint, valid bigint, silver bigint")
    alerts = {(r.alert, r.subject.rsplit("-", 1)[-1]) for r in
              quality.landing_alerts(files, lines, counts, min_bytes=5, max_bytes=1000).collect()}
    assert ("unusual_size", "02.ndjson") in alerts
    assert ("empty_file", "01.ndjson") in alerts
    assert ("size_mismatch", "02.ndjson") in alerts
    assert not any(a == "unusual_size" and s == "01.ndjson" for a, s in alerts)


def test_clean_events_are_sorted_once(spark):
    silver = cleaning.clean_events(_classified(spark, [event("2025-11-08T10:00:00Z", "u1", "/", "direct", "mobile")]))
    assert silver._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
