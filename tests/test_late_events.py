"""Late events go back to their own day; other stored days stay untouched."""

import datetime as dt

from tests.helpers import DAY, event, lines_df
from weblens.operators import cleaning
from weblens.plans import late_events
from weblens.session import new_work_dir


def test_late_events_join_their_day(spark):
    next_day = DAY + dt.timedelta(days=1)
    first = [event("2025-11-08T10:00:00Z", "u1", "/"), event("2025-11-09T10:00:00Z", "u1", "/early")]
    second = [event("2025-11-08T10:05:00Z", "u1", "/late"), event("2025-11-08T10:00:00Z", "u1", "/", device="tablet"),
              event("2025-11-07T10:00:00Z", "u1", "/no-such-day"), event("2025-11-09T11:00:00Z", "u2", "/"), "not json"]
    arrived = dt.datetime(2025, 11, 9, 23, tzinfo=dt.timezone.utc)
    lines = lines_df(spark, first).union(lines_df(spark, second, next_day, "landing/2025-11-09/c/events-00.ndjson", arrived))
    classified = cleaning.classify(lines, ingest_ts=0, batch_id=0)
    out = new_work_dir(spark, "test_late")
    want = [(DAY, 1, 1, 2, 1, 0), (next_day, 1, 0, 1, 1, 0)]
    for _ in range(2):
        assert sorted(map(tuple, late_events.recover(classified, out).collect())) == want
        stored = spark.read.parquet(f"{out}/silver").select("date", "path", "device").collect()
        assert sorted(map(tuple, stored)) == [(DAY, "/", "tablet"), (DAY, "/late", "desktop")]
        assert spark.read.parquet(f"{out}/gold_events").count() == 2
