import base64
import hashlib

import pytest

from weblens.llm import warc
from weblens.session import new_work_dir

TRICKY = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def round_trip(spark, rows, **options):
    path = new_work_dir(spark, "warc_test")
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), path, **options)
    return path, warc.assemble_transactions(warc.read_records(spark, path)).collect()


def test_round_trip(spark):
    rows = [(1, "http://a.example/x y\n", TRICKY, 0), (2, None, TRICKY, 0), (3, "u", None, 0), (4, "u", "", 0),
            (5, "u", "long " * 50_000, 0), (5, "u", "long " * 50_000, 0)]
    _, captures = round_trip(spark, rows)
    got = {int(c.metadata.fields["page-id"]): c for c in captures}
    assert len(captures) == len(rows) and len(got) == 5
    assert got[2].response.payload.decode() == TRICKY and got[1].response.record_type == "revisit"
    assert got[1].response.refers_to == got[2].capture_id and got[3].response.refers_to == got[4].capture_id
    for page_id, _, html, _ in rows:
        r = got[page_id].response
        assert (r.payload_digest, r.payload_bytes) == (digest(html), len((html or "").encode()))
        assert got[page_id].request.concurrent_to == got[page_id].metadata.concurrent_to == r.record_id


def test_repeated_rows_are_captures_of_their_own(spark):
    rows = [(1, "u", "same", 0)] * 2100 + [(None, None, "", 0)] * 3 + [(2, "u", "other", 0)]
    _, captures = round_trip(spark, rows, min_revisit_bytes=1)
    assert len(captures) == len({c.capture_id for c in captures}) == len(rows)
    assert all(c.response and c.request and c.metadata for c in captures)
    same = [c for c in captures if c.metadata.fields["page-id"] == "1"]
    originals = [c for c in same if c.response.record_type == "response"]
    assert len(same) == 2100 and len(originals) == 1
    assert {c.response.refers_to for c in same} == {None, originals[0].capture_id}
    assert all(c.response.payload_digest == digest("same") for c in same)


def test_small_payloads_are_no_revisits(spark):
    _, captures = round_trip(spark, [(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abc", 0), (4, "u", "abc", 0)],
                             min_revisit_bytes=3)
    kinds = {int(c.metadata.fields["page-id"]): c.response.record_type for c in captures}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_lone_records_and_no_pages(spark):
    path, _ = round_trip(spark, [(1, "u", "x", 0)])
    requests = warc.read_records(spark, path).where("record_type = 'request'")
    lone = warc.assemble_transactions(requests).collect()
    assert len(lone) == 1 and lone[0].response is None and lone[0].request is not None
    assert round_trip(spark, [])[1] == []


def test_split_archives_are_refused(spark):
    path = new_work_dir(spark, "plain_archive")
    spark.range(3).selectExpr("repeat('x', 1000) x").coalesce(1).write.text(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        with pytest.raises(Exception, match="compress archives"):
            warc.read_records(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
