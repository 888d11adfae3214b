"""Approximate jobs against exact answers computed in DuckDB on the same tables."""

import math
import os

from tests.oracle import duck_rows
from weblens import catalog
from weblens.operators import metrics
from weblens.operators import weblog_sql


def _exact(sql_body, d):
    sql = "WITH " + weblog_sql._BASE.strip() + "\n" + sql_body
    return duck_rows(sql, d)[1]


def test_unique_users_within_5_percent(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    exact = dict(_exact("SELECT date, count(DISTINCT user_id) FROM silver GROUP BY date", d))
    got = {r.date: r.users_estimate for r in catalog.approx_daily_unique_users(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_error(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    durations = {}
    for day, sec in _exact("SELECT date, session_duration_sec FROM sessions", d):
        durations.setdefault(day, []).append(sec)
    for r in catalog.session_duration_quantiles_approx(spark, d).collect():
        values = sorted(durations[r.date])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_top_paths_bounds(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    views = {}
    totals = {}
    for day, path, n in _exact("SELECT date, path, count(*) FROM silver GROUP BY 1, 2", d):
        views[(day, path)] = n
        totals[day] = totals.get(day, 0) + n
    got = catalog.approx_top_paths(spark, d).collect()
    for r in got:
        true = views[(r.date, r.path)]
        assert true <= r.views_est <= true + 0.001 * totals[r.date]
    for day in totals:
        counts = sorted((n for (dd, _), n in views.items() if dd == day), reverse=True)
        kth = counts[min(9, len(counts) - 1)]
        must = {p for (dd, p), n in views.items() if dd == day and n > kth + 0.001 * totals[day]}
        assert must <= {r.path for r in got if r.date == day}


def test_top_paths_among_very_many(spark):
    """A day with 300,000 paths seen once and 12 frequent ones."""
    rare = spark.range(300_000).selectExpr("date'2025-11-03' date", "concat('/p/', id) path")
    common = spark.range(78).selectExpr("explode(sequence(1, 1000)) n", "floor((sqrt(8 * id + 1) - 1) / 2) k").selectExpr(
        "date'2025-11-03' date", "concat('/common/', k) path")
    got = metrics.approx_top_paths(rare.union(common), k=10).collect()
    assert [(r.rank, r.path) for r in got] == [(11 - k + 1, f"/common/{k}") for k in range(11, 1, -1)]
    for r in got:
        true = 1000 * (int(r.path.rsplit("/")[-1]) + 1)
        assert true <= r.views_est <= true + 0.001 * 378_000
