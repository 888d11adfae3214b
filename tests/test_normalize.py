"""Field normalizers and timestamp parsing on hand-made values."""

import pytest
from pyspark.sql import functions as F

from weblens.functions.text import normalize_device, normalize_path, normalize_referrer, normalize_string
from weblens.functions.timestamps import parse_iso_utc

PATH_CASES = [
    (None, None, None), ("", None, None), ("   ", None, None), ("?x=1", None, None),
    ("productos", "/productos", "/productos"),
    ("//double-slash", "/double-slash", "/double-slash"),
    ("/A//b/?q=1", "/a/b/", "/a/b/"),
    ("/a#Frag", "/a#frag", "/a#frag"),
    ("/a ?q", "/a ", "/a "),
    ("\tGoogle\n", "/google", "google"),
    ("(not set)", "/(not set)", None),
    ("site.com", "/site.com", "/site.com"),
    ("http://malformed", "/http:/malformed", "/http:/malformed"),
    ("file://local", "/file:/local", "/file:/local"),
    ("　/Ñandú ", "/ñandú", "/ñandú"),
]


def test_path_and_referrer(spark):
    df = spark.createDataFrame([(c[0],) for c in PATH_CASES], "v string")
    got = df.select("v", normalize_path(F.col("v")).alias("p"), normalize_referrer(F.col("v")).alias("r")).collect()
    assert [(r["v"], r["p"], r["r"]) for r in got] == PATH_CASES


def test_absolute_urls_can_be_rejected(spark):
    df = spark.createDataFrame([("http://malformed",), ("/ok",)], "v string")
    got = df.select(normalize_path(F.col("v"), reject_absolute_urls=True).alias("p")).collect()
    assert [r["p"] for r in got] == [None, "/ok"]


def test_user_and_device(spark):
    df = spark.createDataFrame([(" U1 ", "Mobile"), ("　\n", "toaster"), ("x\x1c", " TABLET\t")],
                               "u string, d string")
    got = df.select(normalize_string(F.col("u")).alias("u"), normalize_device(F.col("d")).alias("d")).collect()
    assert [(r["u"], r["d"]) for r in got] == [("u1", "mobile"), (None, None), ("x", "tablet")]


@pytest.mark.parametrize("raw,expected", [
    ("2025-11-03T00:03:29Z", "2025-11-03 00:03:29.000000"),
    ("2025-11-03 00:12:21", "2025-11-03 00:12:21.000000"),
    ("2025-11-03T06:17:09+05:00", "2025-11-03 01:17:09.000000"),
    ("2025-11-03T01:15:16.201Z", "2025-11-03 01:15:16.201000"),
    ("2025-11-03T01:15:16.123456-01:00", "2025-11-03 02:15:16.123456"),
    ("03-01-2025 10:15:00", None), ("ayer", None), ("1731060000", None),
    ("2025-13-45T99:00:00Z", None), ("2025-02-30T00:00:00Z", None), ("2025-11-03", None), ("10:15:00", None),
])
def test_iso_timestamps(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(F.date_format(parse_iso_utc(F.col("s")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()["t"]
    assert got == expected
