"""Data-quality checks: coverage, quarantine shares, reconciliation, landing alerts.

Every check works per processing day from small per-day counts, so they
scale with the number of days, not the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.timestamps import day_start, utc_date
from weblens.operators.cleaning import STATUS_BAD, STATUS_VALID, line_status_counts

REJECT_REASONS = ("ts", "user_id", "path", "referrer", "device", "outside_day")


def day_counts(classified: DataFrame, silver: DataFrame) -> DataFrame:
    """Per processing day: bronze, bad, quarantined, valid and silver row counts.

    Line counts come from distinct (file_path, line_no); silver from the
    deduplicated table.
    """
    st = line_status_counts(classified)
    per_day = st.groupBy("day").agg(
        F.sum(F.when(F.col("_status") != STATUS_BAD, F.col("count"))).alias("bronze"),
        F.sum(F.when(F.col("_status") == STATUS_BAD, F.col("count"))).alias("bad"),
        F.sum(F.when(F.col("_status").isin(*REJECT_REASONS), F.col("count"))).alias("quarantined"),
        F.sum(F.when(F.col("_status") == STATUS_VALID, F.col("count"))).alias("valid"),
    )
    sv = silver.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("silver"))
    out = per_day.join(sv, "day", "full")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("bronze", "bad", "quarantined", "valid", "silver")])


def coverage(counts: DataFrame) -> DataFrame:
    """Bronze → silver per day, and the report's coverage percentage."""
    return counts.select(
        "day",
        F.col("bronze").alias("bronze_rows"),
        F.col("bad").alias("bad_lines"),
        F.col("silver").alias("silver_rows"),
        (F.col("bronze") - F.col("silver")).alias("diff"),
        F.when(F.col("bronze") > 0,
               F.lit(100.0) * F.col("silver") / (F.col("bronze") + F.col("bad")))
        .otherwise(F.lit(0.0)).alias("coverage_pct"),
    )


def quarantine_summary(classified: DataFrame, counts: DataFrame) -> DataFrame:
    """Rejected rows per day and reason with their share of non-blank lines."""
    st = line_status_counts(classified).where(
        F.col("_status").isin(STATUS_BAD, *REJECT_REASONS))
    denom = counts.select("day", (F.col("bronze") + F.col("bad")).alias("_lines"))
    j = st.join(denom, "day")
    total = F.sum("count").over(Window.partitionBy("day"))
    return j.select(
        "day", F.col("_status").alias("reason"), F.col("count").alias("rows"),
        (F.lit(100.0) * F.col("count") / F.col("_lines")).alias("pct"),
        (F.lit(100.0) * total / F.col("_lines")).alias("total_pct"),
    )


def reconcile(counts: DataFrame, silver: DataFrame, events: DataFrame) -> DataFrame:
    """Per day: silver = bronze - quarantined - duplicates, and no out-of-day silver.

    ``events`` (see cleaning.event_counts) tells how many different events
    the valid lines hold; lines beyond that are duplicates. As it doesn't
    depend on silver, lost silver rows show.
    """
    start = day_start(F.col("date"))
    ood = silver.groupBy(F.col("date").alias("day")).agg(
        F.count_if((F.col("ts") < start) | (F.col("ts") >= start + F.expr("INTERVAL 1 DAY"))
                   | (utc_date(F.col("ts")) != F.col("date"))).alias("out_of_day"))
    j = counts.join(ood, "day", "left").join(events, "day", "left")
    dup = F.col("valid") - F.coalesce("events", F.lit(0))
    balanced = F.col("silver") == F.col("bronze") - F.col("quarantined") - dup
    out_of_day = F.coalesce(F.col("out_of_day"), F.lit(0)).cast("long")
    return j.select(
        "day", "bronze", "quarantined", dup.alias("duplicates"), "silver",
        out_of_day.alias("out_of_day"), balanced.alias("balanced"),
        (balanced & (out_of_day == 0)).alias("ok"),
    )


def freshness(files: DataFrame, deadline_hours: int = 27) -> DataFrame:
    """Per landing day: last landing time and files landed after D+1 03:00 UTC."""
    deadline = day_start(F.col("day")) + F.make_dt_interval(F.lit(0), F.lit(deadline_hours))
    return files.withColumn("deadline", deadline).groupBy("day", "deadline").agg(
        F.max("landed_at").alias("last_landed"),
        F.count_if(F.col("landed_at") > F.col("deadline")).alias("late_files"),
    ).withColumn("on_time", F.col("late_files") == 0)


def landing_alerts(files: DataFrame, lines: DataFrame, counts: DataFrame,
                   max_reject_pct: float = 10.0, min_bytes: int | None = None,
                   max_bytes: int | None = None) -> DataFrame:
    """Missing, empty and mis-sized drop files, and days with too many rejections.

    Expected windows: for each collector, every hour it used on any day, on
    every day from the first to the last listed day. Sizes are checked
    against the distinct lines' UTF-8 bytes plus one newline each. With
    ``min_bytes`` / ``max_bytes``, non-empty files outside those bounds also
    raise 'unusual_size' (value: the listed size).
    """
    # The day range is one row; every (collector, hour) slot expands over it.
    bounds = files.agg(F.min("day").alias("d0"), F.max("day").alias("d1")).withColumn("_k", F.lit(1))
    slots = files.select("collector", "hour").distinct().withColumn("_k", F.lit(1))
    expected = slots.join(F.broadcast(bounds), "_k").select(
        "collector", "hour", F.explode(F.sequence("d0", "d1")).alias("day"))
    have = files.select("day", "collector", "hour")
    missing = expected.join(have, ["day", "collector", "hour"], "left_anti").select(
        "day", F.lit("missing_file").alias("alert"),
        F.format_string("landing/%s/%s/events-%02d.ndjson",
                        F.date_format("day", "yyyy-MM-dd"), F.col("collector"), F.col("hour"))
        .alias("subject"),
        F.lit(None).cast("double").alias("value"))
    empty = files.where(F.col("size_bytes") == 0).select(
        "day", F.lit("empty_file").alias("alert"), F.col("file_path").alias("subject"),
        F.lit(0.0).alias("value"))
    # Only keys and lengths cross the network, never the line text.
    line_bytes = (lines.select("file_path", "line_no", (F.octet_length("line") + 1).alias("_b"))
                  .dropDuplicates(["file_path", "line_no"])
                  .groupBy("file_path")
                  .agg(F.sum("_b").alias("_bytes")))
    sized = files.join(line_bytes, "file_path", "left").withColumn(
        "_bytes", F.coalesce(F.col("_bytes"), F.lit(0)))
    mismatch = sized.where(F.col("_bytes") != F.col("size_bytes")).select(
        "day", F.lit("size_mismatch").alias("alert"), F.col("file_path").alias("subject"),
        F.col("_bytes").cast("double").alias("value"))
    pct = F.lit(100.0) * (F.col("quarantined") + F.col("bad")) / (F.col("bronze") + F.col("bad"))
    high = counts.where((F.col("bronze") + F.col("bad")) > 0).withColumn("_pct", pct).where(
        F.col("_pct") > max_reject_pct).select(
        "day", F.lit("high_quarantine").alias("alert"), F.lit("day").alias("subject"),
        F.col("_pct").alias("value"))
    out = missing.unionByName(empty).unionByName(mismatch).unionByName(high)
    if min_bytes is not None or max_bytes is not None:
        size = F.col("size_bytes")
        odd = F.lit(False)
        if min_bytes is not None:
            odd = odd | (size < min_bytes)
        if max_bytes is not None:
            odd = odd | (size > max_bytes)
        out = out.unionByName(files.where((size > 0) & odd).select(
            "day", F.lit("unusual_size").alias("alert"), F.col("file_path").alias("subject"),
            size.cast("double").alias("value")))
    return out


def unusual_file_sizes(files: DataFrame, k: float = 5.0) -> DataFrame:
    """Files whose size is more than ``k`` usual deviations from what their collector sends at that hour.

    Usual are the median size over all days and the median deviation from
    it, which a few odd files hardly move. Where all sizes are the same, any
    other size is unusual.
    """
    slot = ["collector", "hour"]
    # One row for each file, and as many files to a slot as there are days.
    usual = files.join(files.groupBy(*slot).agg(F.median("size_bytes").alias("usual_bytes")), slot)
    off = F.abs(F.col("size_bytes") - F.col("usual_bytes"))
    spread = usual.groupBy(*slot).agg(F.median(off).alias("spread_bytes"))
    return usual.join(spread, slot).where(off > k * F.col("spread_bytes")).select(
        "file_path", "day", *slot, "size_bytes", "usual_bytes", "spread_bytes")


def late_event_lag(classified: DataFrame) -> DataFrame:
    """Lines with all five fields, counted by processing day minus event date."""
    ok = classified.where(F.col("_status").isin("outside_day", STATUS_VALID))
    per_line = ok.select("day", "file_path", "line_no", "user_id",
                         F.datediff("day", utc_date(F.col("ts"))).alias("lag_days")).dropDuplicates(
        ["file_path", "line_no"])
    return per_line.groupBy("day", "lag_days").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("distinct_users"))
