"""Stable identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_id(user_id: Column, date: Column, session_idx: Column) -> Column:
    """First 16 hex digits of SHA-1 over 'user_id|YYYY-MM-DD|session_idx'."""
    key = F.concat_ws(
        "|", user_id, F.date_format(date, "yyyy-MM-dd"), session_idx.cast("string")
    )
    return F.substring(F.sha1(key.cast("binary")), 1, 16)
