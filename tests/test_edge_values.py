"""Single values worked out by hand, at the borders of the rules."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import DAY, event, lines_df
from weblens.functions.timestamps import parse_iso_utc
from weblens.operators import cleaning, corpus, quality, site
from weblens.plans import storage
from weblens.session import new_work_dir

WHEN = dt.datetime(2025, 1, 1)


def column(spark, values, expression):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    return [r.x for r in rows.select("k", expression(F.col("v")).cast("string").alias("x")).orderBy("k").collect()]


def notes(spark, *texts):
    rows = [(f"content/{name}.md", text, WHEN) for name, text in texts]
    return corpus.scan(spark.createDataFrame(rows, "file_path string, text string, modified_at timestamp"))


def test_timestamps(spark):
    texts = ["2025-11-08T10:00:00Z\n", "2025-11-08T10:00:00.1234567890123Z", "2025-11-08 10:00:00", "2025-11-08T10:00"]
    assert column(spark, texts, parse_iso_utc) == [None, "2025-11-08 10:00:00.123456", "2025-11-08 10:00:00", None]


def test_note_dates(spark):
    texts = ["2024-03-01T10:15", "2024-03-01 10:15+02:00", "2024-03-01", "1970-01-01", "soon"]
    assert column(spark, texts, corpus.parse_doc_date) == [
        "2024-03-01 10:15:00", "2024-03-01 08:15:00", "2024-03-01 00:00:00", None, None]


def test_headings_of_notes_that_share_a_slug(spark):
    scanned = notes(spark, ("a/index", "# Uno"), ("a/_index", "# Dos"), ("b", "# Uso de C#\n## Fin ##\n## Fin"))
    got = corpus.table_of_contents(scanned).orderBy("ord").collect()
    assert [(r.slug, r.depth, r.text) for r in got] == [("b", 0, "Uso de C#"), ("b", 1, "Fin"), ("b", 1, "Fin")]
    assert got[1].anchor != got[2].anchor


def test_text_after_a_long_code_fence_counts(spark):
    text = "````\n```\n#no\n```\n#no\n````\n#yes\n~~~\n#no\n~~~~\n#also"
    assert column(spark, [text], corpus.inline_tags) == ["[yes, also]"]


def test_summary_stops_at_the_first_sentence_that_does_not_fit(spark):
    text = "Short one. " + "long " * 40 + "end. Short two."
    assert column(spark, [text], lambda c: site.summary(F.lit(None).cast("string"), c)) == ["Short one."]


def test_reconciling_notices_lost_rows(spark):
    lines = [event(f"2025-11-08T10:0{k}:00Z", "u1", "/") for k in range(6)]
    classified = cleaning.classify(lines_df(spark, [*lines, lines[0], "junk"]))
    silver = cleaning.clean_events(classified)
    for rows, duplicates, ok in ((silver, 1, True), (silver.where("minute(ts) < 4"), 1, False)):
        found = quality.reconcile(quality.day_counts(classified, rows), rows, cleaning.event_counts(classified)).first()
        assert (found.day, found.duplicates, found.ok) == (DAY, duplicates, ok)


def test_a_report_is_one_named_file_that_a_rerun_replaces(spark):
    root = new_work_dir(spark, "report_file")
    for run, text in enumerate(("# Old\nline", "# New\nline\n")):
        files = spark.createDataFrame([("2025-11-08-reporte.md", text)], "name string, t string")
        storage.write_text_files(files, f"{root}/reports", f"{root}/{run}")
    assert [r.value for r in spark.read.text(f"{root}/reports", wholetext=True).collect()] == ["# New\nline\n\n"]
