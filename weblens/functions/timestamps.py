"""Timestamp and date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, 'T' or space, time, optional fraction, optional zone.
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000


def parse_iso_utc(c: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp; anything else gives null.

    Strings without a zone are read as UTC. Impossible dates give null.
    The shape is checked first because the unformatted parser also accepts
    bare dates and bare times.
    """
    short = F.regexp_replace(c, r"(\.\d{6})\d+", "$1")  # timestamps hold microseconds
    zoned = F.when(c.rlike(_ZONE_PATTERN), short).otherwise(F.concat(short, F.lit("Z")))
    return F.when(c.rlike(ISO_TS_PATTERN), F.try_to_timestamp(zoned))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)
