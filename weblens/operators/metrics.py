"""Gold views and daily figures computed from silver events and sessions.

All are exact hash aggregates (partial aggregation before the shuffle),
except the ``approx_*`` views, which bound memory for very large days.
Rankings use an explicit total order so results do not depend on
partitioning; per-day top-k uses a window limit so each day is cut
before the final sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.config import PipelineConfig
from weblens.operators.sessions import flag_names


def safe_div(a: Column, b: Column) -> Column:
    """a / b as a double, 0.0 when b is 0 or null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position of every row in a total ``order``, computed in parallel.

    A window without partitioning would sort all rows in one task. Instead
    the rows are range-partitioned and sorted inside each partition; a tiny
    aggregate (one row per partition) gives each partition's offset, and a
    row's rank is its partition's offset plus its position inside it. The
    offsets table is bounded by the partition count, so broadcasting it is
    safe. ``order`` must be a total order (end with a unique key).
    """
    from weblens.session import cut_lineage

    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    parts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("_pid", "_first", F.coalesce(before, F.lit(0)).alias("_off"))
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_mid", "_first", "_off")


def users_stats(sessions: DataFrame, by_day: bool = False) -> DataFrame:
    """Per user: sessions, purchases, mean duration, events, and a unique rank; ``by_day`` counts and ranks each date apart."""
    days = ["date"] if by_day else []
    per_user = sessions.groupBy(*days, "user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchases_in_session").cast("long").alias("purchases"),
        F.avg("session_duration_sec").alias("avg_session_duration_sec"),
        F.sum("pageviews").cast("long").alias("events"),
    )
    order = [*map(F.asc, days), F.desc("purchases"), F.desc("sessions"), F.desc("events"), F.asc("user_id")]
    ranked = global_rank(per_user, order)
    if by_day:
        # One row for each date.
        first = F.broadcast(ranked.groupBy("date").agg(F.min("rank").alias("_first")))
        ranked = ranked.join(first, "date").withColumn("rank", F.col("rank") - F.col("_first") + 1)
    return ranked.select(*days, "user_id", "sessions", "purchases", "avg_session_duration_sec", "events", "rank")


def top_paths(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed paths over all input, ranked 1..k."""
    views = silver.groupBy("path").agg(F.count(F.lit(1)).alias("views"))
    top = views.orderBy(F.desc("views"), F.asc("path")).limit(k)
    order = Window.orderBy(F.desc("views"), F.asc("path"))
    return top.select(F.row_number().over(order).cast("long").alias("rank"), "path", "views")


def top_paths_per_day(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed paths of each date."""
    views = silver.groupBy("date", "path").agg(F.count(F.lit(1)).alias("views"))
    order = Window.partitionBy("date").orderBy(F.desc("views"), F.asc("path"))
    return (views.withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= k)
            .select("date", "rank", "path", "views"))


def device_usage(silver: DataFrame) -> DataFrame:
    """Silver events per (date, device)."""
    return (silver.where(F.col("device").isNotNull())
            .groupBy("date", "device").agg(F.count(F.lit(1)).alias("events")))


def device_share(silver: DataFrame) -> DataFrame:
    """Events per (date, device) with their percentage of the date's events."""
    usage = device_usage(silver)
    total = F.sum("events").over(Window.partitionBy("date"))
    return usage.withColumn("pct", F.lit(100.0) * F.col("events") / total)


def sessions_per_day(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per date (session rows are unique by construction)."""
    return sessions.groupBy("date").agg(F.count(F.lit(1)).alias("sessions"))


def funnel(sessions: DataFrame, config: PipelineConfig = PipelineConfig(),
           by: list[str] | None = None) -> DataFrame:
    """Session funnel: total, then sessions holding each cumulative flag.

    One aggregate row per group carries all counts; the rates are computed
    on that row and it is then unpivoted into one row per step. Without
    ``by`` the result always has its rows, zero counts included.
    """
    by = list(by or [])
    names = flag_names(config.funnel_steps)
    counts = [F.count(F.lit(1)).alias("c0")] + [
        F.count_if(F.col(n)).alias(f"c{i + 1}") for i, n in enumerate(names)]
    agg = sessions.groupBy(*by).agg(*counts) if by else sessions.agg(*counts)
    labels = config.funnel_labels
    rows = []
    for i in range(len(names) + 1):
        c = F.col(f"c{i}")
        prev = F.col(f"c{i - 1}") if i else None
        rows.append(F.struct(
            F.lit(i + 1).cast("long").alias("step_no"),
            F.lit(labels[i]).alias("step"),
            c.cast("long").alias("count"),
            (F.lit(1.0) if i == 0 else safe_div(c, prev)).alias("rate_step"),
            (F.lit(1.0) if i == 0 else safe_div(c, F.col("c0"))).alias("rate_overall"),
        ))
    return agg.select(*by, F.inline(F.array(*rows)))


def daily_kpis(silver: DataFrame, sessions: DataFrame, days: DataFrame) -> DataFrame:
    """Headline figures per requested day; days without silver rows give zeros.

    ``days`` is a one-column DataFrame of the days to report (``day``).
    """
    ev = silver.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    se = sessions.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchases_in_session").alias("purchases"),
        F.avg("pageviews").alias("avg_pages_per_session"),
        (F.avg("session_duration_sec") / 60.0).alias("avg_session_min"),
    )
    out = days.join(ev, "day", "left").join(se, "day", "left")

    def zero(c, t):
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return out.select(
        "day",
        zero("unique_users", "long"), zero("sessions", "long"), zero("purchases", "long"),
        zero("events", "long"), zero("avg_pages_per_session", "double"),
        zero("avg_session_min", "double"),
    )


KPI_COLUMNS = ("unique_users", "sessions", "purchases", "events",
               "avg_pages_per_session", "avg_session_min")


def kpi_deltas(kpis: DataFrame) -> DataFrame:
    """Change of each KPI from the previous calendar day (null across gaps).

    A self-join on day - 1, not lag(): lag would compare across missing days.
    """
    prev = kpis.select(F.date_add("day", 1).alias("day"),
                       *[F.col(c).alias(f"_p_{c}") for c in KPI_COLUMNS])
    j = kpis.join(prev, "day", "left")
    return j.select("day", *[(F.col(c) - F.col(f"_p_{c}")).alias(f"d_{c}") for c in KPI_COLUMNS])


def user_daily_activity(sessions: DataFrame) -> DataFrame:
    """Per (user, date): events, sessions, purchases, first and last event time."""
    return sessions.groupBy("user_id", "date").agg(
        F.sum("pageviews").cast("long").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("purchases_in_session").cast("long").alias("purchases"),
        F.min("start_ts").alias("first_ts"),
        F.max("end_ts").alias("last_ts"),
    )


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of session duration per date.

    percentile_approx keeps a bounded sketch per group and returns actual
    values; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("session_duration_sec", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_daily_unique_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per date."""
    return silver.groupBy("date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_top_paths(silver: DataFrame, k: int = 10, error: float = 0.001) -> DataFrame:
    """Most viewed paths per date from one frequent-items sketch of bounded size for each date.

    Tasks build sketches of their own rows and only these are shuffled, so
    neither memory nor shuffle grows with the number of distinct paths.
    views_est never undercounts, and exceeds the true count by at most
    ``error`` × the day's events.
    """
    # A sketch with n slots is off by at most 3.5 / n of the rows.
    top = F.expr(f"approx_top_k(path, {int(k)}, {math.ceil(3.5 / error)})")
    ranked = silver.groupBy("date").agg(top.alias("top")).select("date", F.posexplode(F.array_sort(
        F.transform("top", lambda x: F.struct((-x["count"]).alias("views"), x["item"].alias("path"))))))
    return ranked.select("date", (F.col("pos") + 1).cast("long").alias("rank"), F.col("col.path").alias("path"),
                         (-F.col("col.views")).alias("views_est"))


def gold_views(silver: DataFrame, sessions: DataFrame, days: DataFrame,
               config: PipelineConfig = PipelineConfig()) -> dict[str, DataFrame]:
    """The daily gold views by name, each with its processing day in column day.

    Reads both inputs several times, so pass stored tables. ``days`` (column
    day) lists the days to report on.
    """
    by_date = {
        "users_stats": users_stats(sessions, by_day=True), "top_paths": top_paths_per_day(silver, config.top_k),
        "device_usage": device_usage(silver), "sessions_per_day": sessions_per_day(sessions),
        "funnel": funnel(sessions, config, by=["date"])}
    return {name: view.withColumnRenamed("date", "day") for name, view in by_date.items()} | {
        "daily_kpis": daily_kpis(silver, sessions, days)}
