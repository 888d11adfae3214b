"""Gold stage: sessionize clean events and roll them up into sessions.

A session is a run of one user's events in (ts, path) order with no gap
longer than the timeout; by default it also ends at UTC midnight.

Scale design. A crawler can send a large share of all events, so one user's
day must not land in one task. A day with more rows than a task should sort
is cut into time slices of about equal rows, at quantiles of its timestamps;
any other day is one slice.

1. A window over (user, day, slice) finds each event's previous event and
   the session starts inside the slice. For most days this is all.
2. For the days that are cut, a summary with one row per slice (first and
   last ts, local starts) resolves the first event of every slice and the
   number of sessions begun before it. It has a bounded number of rows and
   is broadcast, so events are shuffled once.

Sessions are rolled up the same way: per (session, slice) segments first,
then per session. Funnel flags use first occurrences, which merge with
``min``; purchases use the automaton's transition tables from
``weblens.functions.funnel``, chained in slice order. No step collects a
whole session's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.config import DEFAULT_FUNNEL_STEPS, PipelineConfig
from weblens.functions.funnel import flags_from_firsts, run_tables, step_index, transition_table
from weblens.functions.hashing import session_id
from weblens.functions.timestamps import utc_date
from weblens.session import cut_lineage

DEFAULT_FLAG_NAMES = (
    "saw_root",
    "saw_productos_after_root",
    "saw_carrito_after_productos",
    "saw_checkout_after_carrito",
)

# All rows would make at most this many slices; cuts are searched in rows of CUT_ROW.
MAX_SLICES = 2048
CUT_ROW = 32

SESSION_COLUMNS = (
    "session_id", "user_id", "date", "start_ts", "end_ts", "pageviews", "device_first",
    *DEFAULT_FLAG_NAMES, "purchases_in_session", "session_duration_sec",
)

GOLD_EVENT_COLUMNS = (
    "user_id", "ts", "path", "referrer", "device", "date",
    "gap_min", "is_new_session", "session_idx", "session_id",
)


def flag_names(steps) -> tuple[str, ...]:
    """Output names of the funnel flags for a list of steps."""
    if tuple(steps) == DEFAULT_FUNNEL_STEPS:
        return DEFAULT_FLAG_NAMES
    return tuple(f"saw_step_{i + 1}" for i in range(len(steps)))


def _group_cols(split_at_midnight: bool) -> list[str]:
    return ["user_id", "date"] if split_at_midnight else ["user_id"]


def slice_cuts(silver: DataFrame, g: list[str], config: PipelineConfig) -> DataFrame | None:
    """(g, _cuts): the times, in microseconds, at which each busy group is cut, as rows of CUT_ROW cuts.

    The result is stored, since quantiles are approximate and every later
    step must see the same cuts. Without a busy group it is None, and
    ``silver`` need not be read again for them.

    A slice holds about ``slice_rows`` rows, or 1 / MAX_SLICES of all rows
    if that is more. So fewer than MAX_SLICES groups are cut, into fewer than
    2 * MAX_SLICES slices in all, whatever the size of the input.
    """
    counts = silver.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    total, most = counts.agg(F.sum("_n"), F.max("_n")).first()
    rows = max(config.slice_rows, (total or 0) / MAX_SLICES)
    if (most or 0) <= rows:
        return None
    busy = F.broadcast(counts.where(F.col("_n") > rows))
    quantiles = F.percentile_approx(F.unix_micros("ts"), [k / MAX_SLICES for k in range(1, MAX_SLICES)], 10 * MAX_SLICES)
    cuts = silver.join(busy, g).groupBy(*g).agg(F.ceil(F.first("_n") / rows).alias("_k"), quantiles.alias("_q"))
    wanted = F.transform(F.sequence(F.lit(1), F.col("_k") - 1),
                         lambda i: F.get("_q", F.floor(i * MAX_SLICES / F.col("_k")).cast("int") - 1))
    cuts = cuts.select(*g, F.array_distinct(wanted).alias("_all"))
    starts = F.sequence(F.lit(1), F.size("_all"), F.lit(CUT_ROW))
    return cut_lineage(cuts.select(*g, F.transform(starts, lambda i: F.slice("_all", i, CUT_ROW)).alias("_cuts")))


def with_slices(silver: DataFrame, cuts: DataFrame | None, g: list[str]) -> DataFrame:
    """Add ``_chunk``, the number of the event's time slice in its group; ``cuts`` is a result of slice_cuts."""
    if cuts is None:
        return silver.withColumn("_chunk", F.lit(0).cast("long"))
    t = F.unix_micros("ts")
    full = F.size(F.filter("_cuts", lambda row: F.element_at(row, -1) <= t))
    last = F.size(F.filter(F.coalesce(F.get("_cuts", full), F.array().cast("array<bigint>")), lambda c: c <= t))
    chunk = F.when(F.col("_cuts").isNull(), 0).otherwise(full * CUT_ROW + last).cast("long")
    return silver.join(F.broadcast(cuts), g, "left").withColumn("_chunk", chunk).drop("_cuts")


def _gap_micros(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def _starts_in_slices(ev: DataFrame, g: list[str], limit: Column) -> DataFrame:
    """Add each event's previous event in its slice, whether a gap lies between, and the gaps so far."""
    w = Window.partitionBy(*g, "_chunk").orderBy("ts", "path")
    ev = ev.withColumn("_prev_local", F.lag("ts").over(w))
    ev = ev.withColumn("_new_local",
                       F.coalesce(_gap_micros(F.col("ts"), F.col("_prev_local")) > limit, F.lit(False)))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ev.withColumn("_cum_local", F.sum(F.col("_new_local").cast("long")).over(so_far))


def _slice_summary(ev: DataFrame, g: list[str], limit: Column) -> DataFrame:
    """Per slice: the last event before it, whether it begins a session, and the sessions begun before it."""
    slices = ev.groupBy(*g, "_chunk").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"),
        F.sum(F.col("_new_local").cast("long")).alias("_n_local"))
    w = Window.partitionBy(*g).orderBy("_chunk")
    slices = slices.withColumn("_prev_slice_last", F.lag("_last_ts").over(w))
    first_new = F.coalesce(_gap_micros(F.col("_first_ts"), F.col("_prev_slice_last")) > limit, F.lit(True))
    begun = F.sum(F.col("_first_new").cast("long") + F.col("_n_local"))
    return slices.withColumn("_first_new", first_new).select(
        *g, "_chunk", "_prev_slice_last", "_first_new",
        begun.over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))


def sessionize(silver: DataFrame, config: PipelineConfig = PipelineConfig(),
               split_at_midnight: bool | None = None) -> DataFrame:
    """Gold events: silver plus gap_min, is_new_session, session_idx, session_id.

    ``split_at_midnight`` (default from config) groups by (user_id, date);
    otherwise by user_id alone, and session_id is left for the roll-up,
    which knows each session's first date. The internal slice column
    ``_chunk`` is kept for the roll-up.
    """
    split = config.split_at_midnight if split_at_midnight is None else split_at_midnight
    g = _group_cols(split)
    limit = F.lit(int(round(config.session_timeout_min * 60_000_000)))
    cuts = slice_cuts(silver, g, config)
    ev = _starts_in_slices(with_slices(silver, cuts, g), g, limit)
    if cuts is None:
        ev = ev.withColumns({"_prev_slice_last": F.lit(None).cast("timestamp"), "_first_new": F.lit(True), "_before": F.lit(0)})
    else:
        busy = silver.join(F.broadcast(cuts.select(*g)), g, "left_semi")
        summary = _slice_summary(_starts_in_slices(with_slices(busy, cuts, g), g, limit), g, limit)
        ev = ev.join(F.broadcast(summary), [*g, "_chunk"], "left")
    prev = F.coalesce("_prev_local", "_prev_slice_last")
    first_new = F.coalesce("_first_new", F.lit(True))
    begun = F.coalesce("_before", F.lit(0)) + first_new.cast("long") + F.col("_cum_local")
    out = ev.select(
        *[c for c in silver.columns if c != "_chunk"],
        (_gap_micros(F.col("ts"), prev) / F.lit(60_000_000.0)).alias("gap_min"),
        F.when(F.col("_prev_local").isNull(), first_new).otherwise(F.col("_new_local")).alias("is_new_session"),
        begun.alias("session_idx"), "_chunk")
    if split:
        out = out.withColumn("session_id", session_id(F.col("user_id"), F.col("date"), F.col("session_idx")))
    return out


def _segments(gold: DataFrame, config: PipelineConfig, split: bool,
              with_paths: bool = False, first: tuple[str, ...] = ("device",)) -> DataFrame:
    """Per (session, slice) partial roll-up; partitioned like the events.

    ``first`` names the columns to keep of each first event.
    """
    g = _group_cols(split)
    if "_chunk" not in gold.columns:
        gold = with_slices(gold, slice_cuts(gold, g, config), g)
    steps = list(config.funnel_steps)
    n = len(steps)
    k = step_index(F.col("path"), steps)
    aggs = [
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("pageviews"),
        F.min(F.struct("ts", "path", *first)).alias("_first_ev"),
        *[F.min(F.when(F.col("path") == F.lit(s), F.struct("ts", "path"))).alias(f"_f{i}")
          for i, s in enumerate(steps)],
        F.array_sort(F.collect_list(F.when(k.isNotNull(), F.struct("ts", "path", k.alias("k")))))
        .alias("_steps"),
    ]
    if with_paths:
        aggs.append(F.array_sort(F.collect_list(F.struct("ts", "path"))).alias("_paths"))
    seg = gold.groupBy(*g, "session_idx", "_chunk").agg(*aggs)
    seg = seg.withColumn("_table", transition_table(F.transform("_steps", lambda x: x["k"]), n))
    return seg.drop("_steps")


def sessions(gold: DataFrame, config: PipelineConfig = PipelineConfig(),
             split_at_midnight: bool | None = None, keep_idx: bool = False,
             keep_referrer: bool = False) -> DataFrame:
    """One row per session: span, page views, first device, flags, purchases.

    ``keep_idx`` adds session_idx, ``keep_referrer`` the first event's
    referrer as referrer_first.

    Without the midnight split, ``date`` is the UTC date of the session's
    first event and session_id hashes that date.
    """
    split = config.split_at_midnight if split_at_midnight is None else split_at_midnight
    g = _group_cols(split)
    steps = list(config.funnel_steps)
    names = flag_names(steps)
    seg = _segments(gold, config, split, first=("device", "referrer") if keep_referrer else ("device",))
    s = seg.groupBy(*g, "session_idx").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("pageviews").alias("pageviews"),
        F.min("_first_ev").alias("_first_ev"),
        *[F.min(f"_f{i}").alias(f"_f{i}") for i in range(len(steps))],
        F.array_sort(F.collect_list(F.struct("_chunk", "_table"))).alias("_tables"),
    )
    if not split:
        s = s.withColumn("date", utc_date(F.col("start_ts")))
    flags = flags_from_firsts([F.col(f"_f{i}") for i in range(len(steps))])
    cols = [
        session_id(F.col("user_id"), F.col("date"), F.col("session_idx")).alias("session_id"),
        "user_id", "date",
    ]
    if keep_idx:
        cols.append("session_idx")
    cols += [
        "start_ts", "end_ts",
        F.col("pageviews").cast("long").alias("pageviews"),
        F.col("_first_ev.device").alias("device_first"),
        *[f.alias(nm) for f, nm in zip(flags, names)],
        run_tables(F.transform("_tables", lambda x: x["_table"])).alias("purchases_in_session"),
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)).alias("session_duration_sec"),
    ]
    if keep_referrer:
        cols.append(F.col("_first_ev.referrer").alias("referrer_first"))
    return s.select(*cols)


def session_paths(gold: DataFrame, config: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Each session's paths in (ts, path) order, repeats kept.

    The array is, by definition, as long as the session; slices are sorted
    locally and only concatenated per session.
    """
    g = _group_cols(True)
    seg = _segments(gold, config, True, with_paths=True)
    s = seg.groupBy(*g, "session_idx").agg(
        F.array_sort(F.collect_list(F.struct("_chunk", F.transform("_paths", lambda x: x["path"]).alias("p"))))
        .alias("_parts"))
    return s.select(
        session_id(F.col("user_id"), F.col("date"), F.col("session_idx")).alias("session_id"),
        "user_id", "date",
        F.flatten(F.transform("_parts", lambda x: x["p"])).alias("paths"),
    )
