"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from weblens.sources.landing import LINE_SCHEMA

DAY = dt.date(2025, 11, 8)
ARRIVED = dt.datetime(2025, 11, 8, 23, 0, tzinfo=dt.timezone.utc)


def event(ts, user, path, referrer="direct", device="desktop", **extra):
    obj = {"ts": ts, "user_id": user, "path": path, "referrer": referrer, "device": device}
    obj.update(extra)
    return json.dumps({k: v for k, v in obj.items() if v is not ...}, ensure_ascii=False)


def lines_df(spark, texts, day=DAY, file_path="landing/2025-11-08/col-000/events-00.ndjson",
             arrived=ARRIVED, start_line=1):
    rows = [(1000 + i, file_path, day, start_line + i, t, arrived) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def silver_df(spark, rows):
    """rows: (user_id, 'HH:MM[:SS]' on DAY or full ISO, path[, device]) → silver DataFrame."""
    out = []
    for r in rows:
        user, t, path = r[0], r[1], r[2]
        device = r[3] if len(r) > 3 else "desktop"
        ts = dt.datetime.fromisoformat(t if "T" in t else f"{DAY.isoformat()}T{t}")
        ts = ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts
        out.append((user, ts, path, "direct", device, ts.date()))
    return spark.createDataFrame(
        out, "user_id string, ts timestamp, path string, referrer string, device string, date date")
