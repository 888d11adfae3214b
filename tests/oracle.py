"""Compare a Spark job's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("weblog_lines", "landing_files", "site_docs", "search_queries")


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if False else ("i", v)
    if v is None:
        return ("n", None)
    return ("s", v)


def _coarse(row):
    """Sort key with doubles cut to 3 decimals, so nearly equal rows line up."""
    def c(v):
        if v[0] == "f" and isinstance(v[1], float):
            return ("f", round(v[1], 3))
        if v[0] == "l":
            return ("l", tuple(c(x) for x in v[1]))
        return v
    return repr(tuple(c(v) for v in row))


def _close(a, b):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=2e-6)
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def spark_rows(df):
    # Collect through Arrow-free path; timestamps come back as naive local
    # datetimes, so render them in UTC on the JVM side first.
    from pyspark.sql import functions as F

    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")}
    out = []
    for r in rows:
        vals = []
        for name, v in zip(df.columns, r):
            if name in ts_cols and v is not None:
                v = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S.%f")
            vals.append(v)
        out.append(tuple(vals))
    return out


def compare(df, sql: str, tables_dir: str, max_show: int = 5):
    """Return a list of difference descriptions (empty when equal as multisets)."""
    dcols, drows = duck_rows(sql, tables_dir)
    srows = spark_rows(df)
    problems = []
    if list(dcols) != list(df.columns):
        problems.append(f"columns differ: spark {df.columns} vs sql {dcols}")
        return problems

    def key(r):
        return tuple(_norm(v) for v in r)
    s = sorted(map(key, srows), key=_coarse)
    d = sorted(map(key, drows), key=_coarse)
    if len(s) != len(d) or not all(_close(a, b) for a, b in zip(s, d)):
        from collections import Counter

        cs, cd = Counter(s), Counter(d)
        only_s = list((cs - cd).elements())
        only_d = list((cd - cs).elements())
        problems.append(f"rows differ: spark {len(s)} sql {len(d)}; only spark {len(only_s)}, only sql {len(only_d)}")
        problems += [f"  spark: {r}" for r in only_s[:max_show]]
        problems += [f"  sql:   {r}" for r in only_d[:max_show]]
    return problems
