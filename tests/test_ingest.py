"""Micro-batches of landed lines: what was rejected is stored once, however often the loader sends it."""

from tests.helpers import event, lines_df
from weblens.session import new_work_dir
from weblens.streaming.ingest import ingest_batch


def test_lines_sent_again_are_stored_once(spark):
    out = new_work_dir(spark, "test_ingest")
    good, rejected = event("2025-11-08T10:00:00Z", "u1", "/"), event("2025-11-08T10:00:00Z", "", "/")
    first = lines_df(spark, [good, rejected, "not json"])
    more = lines_df(spark, ["not json either", rejected], start_line=4)
    for batch_id, batch in enumerate([first, first.unionByName(more), first.unionByName(more)]):
        for _ in range(2):  # a batch that is repeated after a stop
            ingest_batch(spark, batch, batch_id, out)
    for table, lines in (("bad_lines", [3, 4]), ("quarantine", [2, 5])):
        assert sorted(r.line_no for r in spark.read.parquet(f"{out}/{table}").collect()) == lines
    assert spark.read.parquet(f"{out}/silver").count() == 1
