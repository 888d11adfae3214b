"""How visitors arrive, move and come back: conversion by source, crawlers, weeks, page steps, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.timestamps import utc_date
from weblens.operators.metrics import KPI_COLUMNS, safe_div
from weblens.operators.sessions import DEFAULT_FLAG_NAMES

# Silver events a day above which a user counts as a crawler.
BOT_EVENTS_PER_DAY = 100

ENTRY, EXIT = "entry", "exit"


def conversion_by_referrer(sessions: DataFrame) -> DataFrame:
    """Funnel counts and purchases per first referrer; ``sessions`` carries referrer_first."""
    reached = ("with_root", "with_productos", "with_carrito", "with_checkout")
    counts = sessions.groupBy("referrer_first").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(flag)).alias(name) for flag, name in zip(DEFAULT_FLAG_NAMES, reached)],
        F.sum("purchases_in_session").cast("long").alias("purchases"))
    return counts.withColumn("conversion_rate", safe_div(F.col("with_checkout"), F.col("sessions")))


def bot_days(activity: DataFrame, threshold: int = BOT_EVENTS_PER_DAY) -> DataFrame:
    """(date, user_id) of users with more than ``threshold`` events on that date."""
    return activity.where(F.col("events") > threshold).select("date", "user_id")


def bot_traffic_share(activity: DataFrame, threshold: int = BOT_EVENTS_PER_DAY) -> DataFrame:
    """Users, events and sessions per date, and how much of them comes from crawlers.

    ``activity`` has one row per (user_id, date) with its events and sessions.
    """
    bot = F.col("events") > threshold

    def of_bots(column: str):
        return F.coalesce(F.sum(F.when(bot, F.col(column))), F.lit(0)).alias(f"bot_{column}")

    days = activity.groupBy("date").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(bot).alias("bot_users"),
        F.sum("events").alias("n_events"), of_bots("events"), F.sum("sessions").alias("n_sessions"), of_bots("sessions"))
    return days.select(
        "date", "users", "bot_users", F.col("n_events").alias("events"), "bot_events",
        (F.lit(100.0) * F.col("bot_events") / F.col("n_events")).alias("event_share_pct"),
        F.col("n_sessions").alias("sessions"), "bot_sessions",
        (F.lit(100.0) * F.col("bot_sessions") / F.col("n_sessions")).alias("session_share_pct"))


def audience_kpis(classified: DataFrame, sessions: DataFrame, days: DataFrame, threshold: int = BOT_EVENTS_PER_DAY) -> DataFrame:
    """Headline figures of each day for people, robots and visits without a user id.

    Robots have more than ``threshold`` events on the date. Nothing tells
    anonymous visitors apart, so only their different events (ts, path) are
    counted, from lines that lack nothing but the user id.
    """
    own = Window.partitionBy("user_id", "date")
    robot = F.sum("pageviews").over(own) > threshold
    marked = sessions.withColumn("audience", F.when(robot, F.lit("robot")).otherwise(F.lit("person")))
    figures = marked.groupBy(F.col("date").alias("day"), "audience").agg(
        F.count_distinct("user_id").alias("users"), F.sum("pageviews").alias("events"), F.count(F.lit(1)).alias("sessions"),
        F.sum("purchases_in_session").cast("long").alias("purchases"), F.avg("pageviews").alias("avg_pages_per_session"),
        (F.avg("session_duration_sec") / 60.0).alias("avg_session_min"))
    groups = days.select("day", F.explode(F.array(F.lit("person"), F.lit("robot"))).alias("audience"))
    known = groups.join(figures, ["day", "audience"], "left").na.fill(0)
    others = [F.col(c).isNotNull() for c in ("ts", "path", "referrer", "device")]
    nobody = classified.where(F.col("user_id").isNull() & others[0] & others[1] & others[2] & others[3]
                              & (utc_date(F.col("ts")) == F.col("day")))
    counted = nobody.select("day", "ts", "path").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("events"))
    anonymous = days.select("day").join(counted, "day", "left").na.fill(0).withColumn("audience", F.lit("anonymous"))
    return known.unionByName(anonymous, allowMissingColumns=True).select("day", "audience", *figures.columns[2:])


def weekly_kpis(sessions: DataFrame, days: DataFrame) -> DataFrame:
    """Headline figures per ISO week that has any of ``days``; a user counts once a week.

    Sessions are summed up per user first, so distinct users need no second
    pass. Averages are over all sessions of the week.
    """
    def week(column: str):
        return F.trunc(column, "week").alias("week_start")

    users = sessions.groupBy(week("date"), "user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("purchases_in_session").alias("purchases"),
        F.sum("pageviews").alias("events"), F.sum("session_duration_sec").alias("seconds"))
    sums = users.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("unique_users"), *[F.sum(c).alias(c) for c in ("sessions", "purchases", "events", "seconds")])
    weeks = days.distinct().groupBy(week("day")).agg(F.count(F.lit(1)).alias("days"))
    return weeks.join(sums, "week_start", "left").select(
        "week_start", "days",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("unique_users", "sessions", "purchases", "events")],
        safe_div(F.col("events"), F.col("sessions")).alias("avg_pages_per_session"),
        (safe_div(F.col("seconds"), F.col("sessions")) / 60.0).alias("avg_session_min"))


def with_weekly_changes(weeks: DataFrame) -> DataFrame:
    """``weeks`` with the change of each figure from the week before, null if that week has no row."""
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), *[F.col(c).alias(f"_{c}") for c in KPI_COLUMNS])
    return weeks.join(before, "week_start", "left").select(
        *weeks.columns, *[(F.col(c) - F.col(f"_{c}")).alias(f"d_{c}") for c in KPI_COLUMNS])


def page_transitions(gold: DataFrame) -> DataFrame:
    """Steps from page to page inside sessions, with 'entry' before the first page and 'exit' after the last.

    ``gold`` is what ``sessionize`` returns. Steps are found inside its time
    slices; a step from one slice to the next comes from a summary with one
    row per slice. So a crawler's day is never ordered in one task.
    """
    day = ["user_id", "date"]
    event = F.struct("ts", "path", "session_id", "is_new_session")
    in_slice = Window.partitionBy(*day, "_chunk").orderBy("ts", "path")
    inside = gold.withColumn("before", F.lag("path").over(in_slice)).select(
        "session_id", F.when(F.col("is_new_session"), F.lit(ENTRY)).otherwise(F.col("before")).alias("from_page"),
        F.col("path").alias("to_page")).where(F.col("from_page").isNotNull())
    slices = gold.groupBy(*day, "_chunk").agg(F.min(event).alias("first"), F.max(F.struct("ts", "path")).alias("last"))
    between = slices.withColumn("before", F.lag("last.path").over(Window.partitionBy(*day).orderBy("_chunk"))).where(
        ~F.col("first.is_new_session")).select("first.session_id", F.col("before").alias("from_page"),
                                               F.col("first.path").alias("to_page"))
    last = gold.groupBy("session_id").agg(F.max(F.struct("ts", "path")).alias("last")).select(
        "session_id", F.col("last.path").alias("from_page"), F.lit(EXIT).alias("to_page"))
    steps = inside.unionByName(between).unionByName(last)
    pairs = steps.groupBy("from_page", "to_page", "session_id").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "from_page", "to_page").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("sessions"))
    return pairs.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_page")))


def cohort_activity(silver: DataFrame) -> DataFrame:
    """(cohort_date, day_offset, active_users) for offsets on which anyone of the cohort came back."""
    users = silver.groupBy("user_id").agg(F.collect_set("date").alias("dates"))
    visits = users.select(F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("date"))
    return visits.groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active_users"))


def retention(activity: DataFrame) -> DataFrame:
    """Share of each cohort that is active on every later day, up to the last day with events.

    ``activity`` is a stored result of ``cohort_activity``; it has at most
    one row for each pair of days.
    """
    last = activity.agg(F.max(F.expr("date_add(cohort_date, day_offset)"))).first()[0]
    cohorts = activity.where("day_offset = 0").select("cohort_date", F.col("active_users").alias("cohort_users"))
    offsets = F.explode(F.sequence(F.lit(0), F.date_diff(F.lit(last).cast("date"), "cohort_date")))
    return cohorts.withColumn("day_offset", offsets).join(activity, ["cohort_date", "day_offset"], "left").select(
        "cohort_date", "day_offset", "cohort_users", F.coalesce("active_users", F.lit(0)).alias("active_users"),
        F.coalesce(F.col("active_users") / F.col("cohort_users"), F.lit(0.0)).alias("retention"))
