"""Bronze and silver stages: parse, normalize, classify and deduplicate lines.

Rather than one filtering pass per failure kind, every line is
classified once, in a single narrow stage, into a ``_status`` column:

* ``blank``        – empty after stripping; counted nowhere;
* ``invalid_json`` – not exactly one JSON object (a bad line);
* ``ts`` … ``device`` – the first required field that is null after
  normalization (a quarantined row);
* ``outside_day``  – valid, but ts is not inside its processing day;
* ``valid``        – goes on to the silver deduplication.

All outputs (bronze, bad lines, quarantine, silver, counts) are filters and
projections of that one classified table, so Spark reads the raw lines once
per action and no stage shuffles the raw text.

Repeated loader rows (same file_path and line_no) are identical, so the
silver deduplication absorbs them; the line-level outputs drop them with a
hash aggregate whose map-side combine collapses copies before the shuffle.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.config import PipelineConfig
from weblens.functions.text import (
    absolute_url,
    lead_slash,
    normalize_device,
    normalize_string,
    path_core,
    referrer_from_core,
    strip_ws,
)
from weblens.functions.timestamps import day_start, parse_iso_utc

EVENT_FIELDS = ("ts", "user_id", "path", "referrer", "device")
LINE_KEY = ("file_path", "line_no")
EVENT_KEY = ("user_id", "ts", "path")
LANDING_ORDER = ("arrived_at", "file_path", "line_no")

# Marker appended as a second array element when parsing, so that trailing
# text after the object makes the whole line invalid.
_END_MARK = "weblens:end-of-line"

STATUS_BLANK = "blank"
STATUS_BAD = "invalid_json"
STATUS_OUTSIDE = "outside_day"
STATUS_VALID = "valid"


def _wrapped_json(trimmed: Column) -> Column:
    """Parse '[<line>,"<mark>"]'; repeated keys keep their last value."""
    return F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(',"' + _END_MARK + '"]')))


def _is_one_object(trimmed: Column, wrapped: Column) -> Column:
    """True when the line is exactly one JSON object with nothing after it."""
    return (
        trimmed.startswith("{")
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK))
    )


def _string_field(obj: Column, name: str) -> Column:
    """The field's text when it is a JSON string; otherwise null."""
    value = F.variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.variant_get(obj, f"$.{name}", "string"))


def parse_lines(lines: DataFrame, ingest_ts=None, batch_id: int | None = None) -> DataFrame:
    """Bronze parse of a line table (file_path, line_no, day, line, arrived_at).

    Adds ``raw_line`` (the stripped text), ``_status`` of 'blank',
    'invalid_json' or 'parsed', the five raw string fields (``*_raw``) and
    lineage columns ``_source_file``, ``_ingest_ts`` and ``_batch_id``.
    Narrow: no shuffle. Each step is its own projection so the JSON text is
    parsed once per line.
    """
    run_ts = ingest_ts if ingest_ts is not None else time.time()
    batch = batch_id if batch_id is not None else int(time.time() * 1000)
    df = lines.select(
        "file_path", "line_no", "day", "arrived_at",
        strip_ws(F.col("line")).alias("raw_line"),
    )
    df = df.withColumn("__v", _wrapped_json(F.col("raw_line")))
    status = (
        F.when(F.col("raw_line") == "", F.lit(STATUS_BLANK))
        .when(F.coalesce(_is_one_object(F.col("raw_line"), F.col("__v")), F.lit(False)), F.lit("parsed"))
        .otherwise(F.lit(STATUS_BAD))
    )
    df = df.withColumn("_status", status)
    df = df.withColumn("__v", F.when(F.col("_status") == "parsed", F.col("__v")))
    df = df.withColumns({f"__{f}": F.variant_get(F.col("__v"), f"$[0].{f}", "variant") for f in EVENT_FIELDS})
    raw = {
        f + "_raw": F.when(F.schema_of_variant(F.col(f"__{f}")) == F.lit("STRING"),
                           F.col(f"__{f}").cast("string"))
        for f in EVENT_FIELDS
    }
    return df.select(
        "file_path", "line_no", "day", "arrived_at", "raw_line", "_status",
        *[v.alias(k) for k, v in raw.items()],
        F.substring_index("file_path", "/", -1).alias("_source_file"),
        F.timestamp_micros(F.lit(int(run_ts * 1_000_000))).alias("_ingest_ts"),
        F.lit(batch).cast("long").alias("_batch_id"),
    )


def classify(lines: DataFrame, config: PipelineConfig = PipelineConfig(),
             ingest_ts=None, batch_id: int | None = None) -> DataFrame:
    """Parse, normalize and classify every line in one narrow stage.

    Output columns: file_path, line_no, day, arrived_at, raw_line, the five
    raw fields (``*_raw``), the five normalized fields, lineage columns and
    ``_status`` (see the module docstring).
    """
    df = parse_lines(lines, ingest_ts, batch_id)
    df = df.withColumns({
        "ts": parse_iso_utc(F.col("ts_raw")),
        "user_id": normalize_string(F.col("user_id_raw")),
        "__pc": path_core(F.col("path_raw")),
        "__rc": path_core(F.col("referrer_raw")),
        "device": normalize_device(F.col("device_raw"), config.devices),
    })
    path = lead_slash(F.col("__pc"))
    referrer = referrer_from_core(F.col("__rc"), config.referrer_sources)
    if config.reject_absolute_urls:
        path = F.when(~absolute_url(F.col("path_raw")), path)
        referrer = F.when(~absolute_url(F.col("referrer_raw")), referrer)
    df = df.withColumns({"path": path, "referrer": referrer}).drop("__pc", "__rc")
    check = None
    for f in config.required_fields:
        cond = F.col(f).isNull()
        check = F.when(cond, F.lit(f)) if check is None else check.when(cond, F.lit(f))
    start = day_start(F.col("day"))
    in_day = (F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 DAY"))
    check = check.when(~in_day, F.lit(STATUS_OUTSIDE)).otherwise(F.lit(STATUS_VALID))
    df = df.withColumn(
        "_status", F.when(F.col("_status") == "parsed", check).otherwise(F.col("_status"))
    )
    # Observed metrics end the projection chain: filters on _status stay
    # above it instead of being rewritten into the whole classification
    # expression, which would multiply the generated code. The metric
    # itself reports the lines read.
    return df.observe(f"weblens_lines_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("lines_read"))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per line (file_path, line_no); loader copies are identical."""
    return df.dropDuplicates(list(LINE_KEY))


def bronze_events(classified: DataFrame) -> DataFrame:
    """Good lines: one raw event per distinct line, fields as written."""
    good = classified.where(~F.col("_status").isin(STATUS_BLANK, STATUS_BAD))
    return distinct_lines(good).select(
        "file_path", "line_no", "day",
        *[F.col(f + "_raw").alias(f) for f in EVENT_FIELDS],
        "_source_file", "_ingest_ts", "_batch_id",
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object."""
    bad = classified.where(F.col("_status") == STATUS_BAD)
    return distinct_lines(bad).select(
        "file_path", "line_no", "day",
        F.col("raw_line").alias("line"),
        F.lit(STATUS_BAD).alias("_error"),
        "_source_file", "_ingest_ts", "_batch_id",
    )


def normalized_events(classified: DataFrame) -> DataFrame:
    """Every good line with its five fields normalized; nothing rejected."""
    good = classified.where(~F.col("_status").isin(STATUS_BLANK, STATUS_BAD))
    return distinct_lines(good).select("file_path", "line_no", "day", *EVENT_FIELDS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rows rejected in cleaning, once each, under their first failing check."""
    rejected = classified.where(~F.col("_status").isin(STATUS_BLANK, STATUS_BAD, STATUS_VALID))
    return distinct_lines(rejected).select(
        "file_path", "line_no", "day", *EVENT_FIELDS, "raw_line",
        F.col("_status").alias("_error"),
        "_source_file", "_ingest_ts", "_batch_id",
    )


def clean_events(classified: DataFrame, keep: str = "last") -> DataFrame:
    """Silver: valid in-day events, one per (user_id, ts, path).

    Among equal keys the last landed line wins (``keep='first'``: the first),
    landing order being (arrived_at, file_path, line_no). Implemented as one
    aggregate with ``max_by``/``min_by`` after events are dealt out by key:
    few events repeat, so they are sorted once, behind the shuffle, and not
    before it as well. A busy user's events spread over many tasks because
    ts is part of the key.
    """
    valid = classified.where(F.col("_status") == STATUS_VALID).repartition("day", "user_id", "ts", "path")
    order = F.struct(*[F.col(c) for c in LANDING_ORDER])
    payload = F.struct("referrer", "device", "_source_file", "_ingest_ts", "_batch_id",
                       *LANDING_ORDER)
    pick = F.max_by(payload, order) if keep == "last" else F.min_by(payload, order)
    return (
        valid.groupBy(F.col("day").alias("date"), "user_id", "ts", "path")
        .agg(pick.alias("_w"))
        .select("user_id", "ts", "path", "_w.referrer", "_w.device", "date",
                "_w._source_file", "_w._ingest_ts", "_w._batch_id",
                F.col("_w.arrived_at").alias("_arrived_at"), F.col("_w.file_path").alias("_file_path"),
                F.col("_w.line_no").alias("_line_no"))
    )


SILVER_LANDING_ORDER = ("_arrived_at", "_file_path", "_line_no")


def merge_silver(existing: DataFrame, incoming: DataFrame, keep: str = "last") -> DataFrame:
    """Merge silver rows by (user_id, ts, path); the latest (or first) landed row wins.

    Both inputs carry the landing-order columns, so the result does not
    depend on the order in which batches are merged, and merging a batch
    twice changes nothing.
    """
    cols = [c for c in existing.columns if c not in ("user_id", "ts", "path", "date")]
    order = F.struct(*[F.col(c) for c in SILVER_LANDING_ORDER])
    payload = F.struct(*cols)
    pick = F.max_by(payload, order) if keep == "last" else F.min_by(payload, order)
    both = existing.unionByName(incoming.select(*existing.columns))
    return both.groupBy("date", "user_id", "ts", "path").agg(pick.alias("_w")).select(
        "user_id", "ts", "path", *[F.col(f"_w.{c}").alias(c) for c in cols], "date")


def event_counts(classified: DataFrame) -> DataFrame:
    """Different valid events (user_id, ts, path) per processing day, counted without building silver."""
    valid = classified.where(F.col("_status") == STATUS_VALID)
    return valid.select("day", "user_id", "ts", "path").distinct().groupBy("day").agg(F.count("*").alias("events"))


def line_status_counts(classified: DataFrame) -> DataFrame:
    """Distinct lines per (day, _status), blank lines excluded.

    Shuffles only the line keys; copies collapse map-side.
    """
    keys = classified.where(F.col("_status") != STATUS_BLANK).select(
        "day", "_status", *LINE_KEY)
    return keys.distinct().groupBy("day", "_status").count()
