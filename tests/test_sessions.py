"""Sessionization, session roll-up and funnel on hand-made events.

Purchases and flags are also checked against a direct Python reading of
their definitions on random sequences.
"""

import itertools
import random

from pyspark.sql import functions as F

from tests.helpers import silver_df
from weblens.config import PipelineConfig
from weblens.operators import metrics, sessions as sess

R, P, C, K = "/", "/productos", "/carrito", "/checkout"

DEMO = [
    ("u1", "10:00", R, "mobile"), ("u1", "10:02", P, "mobile"), ("u1", "10:03", C, "mobile"),
    ("u1", "10:04", K, "mobile"), ("u1", "10:06", C, "mobile"), ("u1", "10:07", K, "mobile"),
    ("u2", "11:00", R, "desktop"), ("u2", "11:03", P, "desktop"),
    ("u3", "09:00", R, "tablet"), ("u3", "09:10", P, "tablet"), ("u3", "10:00:01", R, "tablet"),
]


def _sessions(spark, rows, config=PipelineConfig(), split=True):
    gold = sess.sessionize(silver_df(spark, rows), config, split_at_midnight=split)
    return gold, sess.sessions(gold, config, split_at_midnight=split)


def test_session_demo(spark):
    gold, s = _sessions(spark, DEMO)
    got = {r.session_id: r for r in s.collect()}
    assert set(got) == {"ecd9ac2c8122e1ff", "1ab263a3b854718a", "5e08d814ea99bc12", "3f386f756fa303ff"}
    u1 = got["ecd9ac2c8122e1ff"]
    assert (u1.pageviews, u1.session_duration_sec, u1.purchases_in_session, u1.device_first) == (6, 420.0, 1, "mobile")
    assert u1.saw_checkout_after_carrito
    assert got["3f386f756fa303ff"].session_duration_sec == 0.0
    users = [(r.user_id, r.sessions, r.purchases, r.avg_session_duration_sec, r.events)
             for r in metrics.users_stats(s).orderBy("rank").collect()]
    assert users == [("u1", 1, 1, 420.0, 6), ("u3", 2, 0, 300.0, 3), ("u2", 1, 0, 180.0, 2)]
    fun = [(r["count"], round(r.rate_step, 6), round(r.rate_overall, 6))
           for r in metrics.funnel(s).orderBy("step_no").collect()]
    assert fun == [(4, 1.0, 1.0), (4, 1.0, 1.0), (3, 0.75, 0.75), (1, round(1 / 3, 6), 0.25), (1, 1.0, 0.25)]
    top = [(r.path, r.views) for r in metrics.top_paths(silver_df(spark, DEMO)).orderBy("rank").collect()]
    assert top == [(R, 4), (P, 3), (C, 2), (K, 2)]


def test_empty_funnel_has_five_zero_rows(spark):
    empty = silver_df(spark, DEMO).where(F.lit(False))
    _, s = sess.sessionize(empty), None
    s = sess.sessions(sess.sessionize(empty))
    rows = metrics.funnel(s).orderBy("step_no").collect()
    assert [(r["count"], r.rate_step, r.rate_overall) for r in rows] == [(0, 1.0, 1.0)] + [(0, 0.0, 0.0)] * 4


def test_gap_boundary_and_midnight(spark):
    rows = [("u", "10:00:00", "/a"), ("u", "10:30:00", "/b"), ("u", "11:00:01", "/c"),
            ("u", "23:59:00", "/d"), ("u", "2025-11-09T00:01:00", "/e")]
    gold, s = _sessions(spark, rows)
    idx = {r.path: (r.session_idx, r.is_new_session) for r in gold.collect()}
    assert idx == {"/a": (1, True), "/b": (1, False), "/c": (2, True), "/d": (3, True), "/e": (1, True)}
    _, across = _sessions(spark, rows, split=False)
    assert across.count() == 3


def _same_when_sliced(spark, rows, slice_rows):
    a = {tuple(r) for r in _sessions(spark, rows, PipelineConfig(slice_rows=slice_rows))[1].collect()}
    b = {tuple(r) for r in _sessions(spark, rows, PipelineConfig())[1].collect()}
    return a == b


def test_time_slices_do_not_change_sessions(spark):
    rnd = random.Random(7)
    steps = [R, P, C, K, "/x"]
    rows = []
    t = 0
    for _ in range(300):
        t += rnd.choice([5, 20, 60, 400, 1800, 1801, 4000])
        if t >= 86400:
            break
        rows.append(("bot", f"{t // 3600:02d}:{t % 3600 // 60:02d}:{t % 60:02d}", rnd.choice(steps)))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    assert _same_when_sliced(spark, rows, 1)
    assert _same_when_sliced(spark, rows, 37)


def _purchases(seq):
    state, n = 0, 0
    for x in seq:
        if x == "R":
            state = 1
        elif x == "P" and state == 1:
            state = 2
        elif x == "C" and state == 2:
            state = 3
        elif x == "K" and state == 3:
            state, n = 1, n + 1
    return n


def _flags(seq):
    first = {s: seq.index(s) if s in seq else None for s in "RPCK"}
    out, prev, ok = [], None, True
    for s in "RPCK":
        ok = ok and first[s] is not None and (prev is None or first[s] > first[prev])
        out.append(ok)
        prev = s
    return out


def test_funnel_against_definitions(spark):
    letters = {"R": R, "P": P, "C": C, "K": K, "x": "/x"}
    seqs = ["RPCK", "RPxCxK", "RPCKPCK", "RPCKCK", "PCK", "PRPCK", "RCPCK", "RKPCK", "RPRCK", "RPCRK"]
    rnd = random.Random(11)
    seqs += ["".join(p) for p in itertools.product("RPCK", repeat=4)]
    seqs += ["".join(rnd.choice("RPCKx") for _ in range(rnd.randint(1, 12))) for _ in range(150)]
    rows = []
    for i, sq in enumerate(seqs):
        for j, ch in enumerate(sq):
            rows.append((f"s{i:04d}", f"10:{j:02d}:00", letters[ch]))
    _, s = _sessions(spark, rows)
    got = {r.user_id: r for r in s.collect()}
    for i, sq in enumerate(seqs):
        r = got[f"s{i:04d}"]
        assert r.purchases_in_session == _purchases(sq), sq
        assert [r.saw_root, r.saw_productos_after_root, r.saw_carrito_after_productos,
                r.saw_checkout_after_carrito] == _flags(sq), sq


def test_session_paths_follow_time_order(spark):
    gold, s = _sessions(spark, DEMO)
    paths = {r.session_id: r.paths for r in sess.session_paths(gold).collect()}
    assert paths["ecd9ac2c8122e1ff"] == [R, P, C, K, C, K]
    views = {r.session_id: r.pageviews for r in s.collect()}
    assert {k: len(v) for k, v in paths.items()} == views


def test_bursts_are_split_evenly_and_quiet_days_are_one_slice(spark):
    """A crawler is active all day but sends most events within one minute."""
    rnd = random.Random(3)
    rows = [("bot", f"{h:02d}:{m:02d}:00", R) for h in range(24) for m in (0, 20, 40)]
    rows += [("bot", f"12:30:{i // 20:02d}.{i % 20 * 50:03d}", rnd.choice([R, P, C, K, "/x"])) for i in range(1, 1200)]
    rows += [(f"calm{i}", f"{h:02d}:00", P) for i in range(5) for h in range(0, 24, 3)]
    silver, day = silver_df(spark, rows), ["user_id", "date"]
    sliced = sess.with_slices(silver, sess.slice_cuts(silver, day, PipelineConfig(slice_rows=50)), day)
    sizes = {}
    for r in sliced.groupBy("user_id", "_chunk").count().collect():
        sizes.setdefault(r.user_id, []).append(r["count"])
    assert all(len(sizes[f"calm{i}"]) == 1 for i in range(5))
    assert len(sizes["bot"]) == 26 and max(sizes["bot"]) <= 60
    assert _same_when_sliced(spark, rows, 50)
