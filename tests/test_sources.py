"""Raw NDJSON drop folders read as a line table."""

import os
import tempfile

from pyspark.sql import functions as F

from weblens.operators import cleaning
from weblens.sources.landing import read_ndjson_drops


def test_ndjson_drops(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "2025-11-08", "col-000")
    os.makedirs(folder)
    lines = ['{"ts":"2025-11-08T10:00:00Z","user_id":"u1","path":"/","referrer":"direct","device":"mobile"}',
             "not json", "",
             '{"ts":"2025-11-08T10:00:00Z","user_id":"u1","path":"/","referrer":"direct","device":"tablet"}']
    with open(os.path.join(folder, "events-00.ndjson"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_ndjson_drops(spark, root, ["2025-11-08"])
    rows = sorted((r.line_no, r.line) for r in df.collect())
    assert [n for n, _ in rows] == [1, 2, 3, 4]
    assert df.select(F.min("day")).first()[0].isoformat() == "2025-11-08"
    assert df.first().file_path.endswith("2025-11-08/col-000/events-00.ndjson")
    cl = cleaning.classify(df, ingest_ts=0, batch_id=0)
    silver = cleaning.clean_events(cl).collect()
    assert [(r.user_id, r.device) for r in silver] == [("u1", "tablet")]
    assert cleaning.bad_lines(cl).count() == 1


def test_markdown_tree(spark):
    from weblens.operators import corpus
    from weblens.sources.corpus import read_markdown_tree

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "content", "notas y más")
    os.makedirs(folder)
    with open(os.path.join(folder, "Mi nota & 100%.md"), "w", encoding="utf-8") as fh:
        fh.write("---\ntitle: Nota\n---\nHola [[otra]]\n")
    with open(os.path.join(root, "content", "otra.md"), "w", encoding="utf-8") as fh:
        fh.write("Texto\n")
    docs = read_markdown_tree(spark, os.path.join(root, "content"))
    paths = sorted(r.file_path for r in docs.collect())
    assert paths == ["content/notas y más/Mi nota & 100%.md", "content/otra.md"]
    slugs = sorted(r.slug for r in corpus.scan(docs).collect())
    assert slugs == ["notas-y-más/Mi-nota--and--100-percent", "otra"]


def test_large_inputs_are_cut_into_several_tasks_a_core(spark):
    from weblens.session import LEAST_TASKS_CONF, TASKS_PER_CORE, prepare

    other = spark.newSession()
    least = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    other.conf.set(LEAST_TASKS_CONF[0], 10 * least)
    prepare(other)
    assert [int(other.conf.get(key)) for key in LEAST_TASKS_CONF] == [10 * least, least]
