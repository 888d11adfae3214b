"""Column expressions that clean the text fields of a page view.

Each function maps a string Column to a string Column and stays inside
Spark's generated code: no Python runs per row. Every function reads its
input once, so chained normalizers do not multiply in the generated code.
Trimming and comparing use plain string functions; they run for every field
of every line, where regular expressions would take most of the time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weblens.config import DEFAULT_DEVICES, DEFAULT_REFERRER_SOURCES, REFERRER_NOT_SET

# Unicode white space as Python's str.strip() sees it: the Unicode
# White_Space set plus the four information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
            + "\u2028\u2029\u202f\u205f\u3000")
WS_RUN_PATTERN = rf"(?U){_WS}+"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.btrim(c, F.lit(WS_CHARS))


def empty_to_null(c: Column) -> Column:
    """'' → null; other values unchanged."""
    return F.nullif(c, F.lit(""))


def normalize_string(c: Column) -> Column:
    """Strip and lower-case; an empty result becomes null."""
    return empty_to_null(F.lower(strip_ws(c)))


def path_core(c: Column) -> Column:
    """normalize_string, cut at the first '?', runs of '/' collapsed, empty → null.

    Nothing is stripped again after the cut, so '/a ?q' keeps its space.
    """
    s = F.substring_index(normalize_string(c), "?", 1)
    return empty_to_null(F.regexp_replace(s, "/{2,}", "/"))


def lead_slash(s: Column) -> Column:
    """Prefix '/' unless already there; ``s`` comes from path_core, so it begins with one '/' at most."""
    return F.concat(F.lit("/"), F.ltrim(s, F.lit("/")))


def _alternatives(values: Sequence[str]) -> str:
    return "|".join(re.escape(v) for v in values)


def referrer_from_core(s: Column, sources: Sequence[str] = DEFAULT_REFERRER_SOURCES) -> Column:
    """Referrer from its path_core form: '(not set)' → null, sources kept, else a path."""
    keep = _alternatives([*sources, REFERRER_NOT_SET])
    with_slash = F.regexp_replace(s, rf"^(?!/|(?:{keep})\z)", "/")
    return F.nullif(with_slash, F.lit(REFERRER_NOT_SET))


def absolute_url(raw: Column) -> Column:
    """True when the raw value, stripped, starts with 'scheme://'."""
    return F.lower(strip_ws(raw)).rlike(r"^[a-z][a-z0-9+.\-]*://")


def normalize_path(c: Column, reject_absolute_urls: bool = False) -> Column:
    """Canonical page path: see path_core, then a leading '/' if missing."""
    out = lead_slash(path_core(c))
    if reject_absolute_urls:
        out = F.when(~absolute_url(c), out)
    return out


def normalize_referrer(
    c: Column,
    sources: Sequence[str] = DEFAULT_REFERRER_SOURCES,
    reject_absolute_urls: bool = False,
) -> Column:
    """Referrer: '(not set)' → null, known sources kept, anything else as a path."""
    out = referrer_from_core(path_core(c), sources)
    if reject_absolute_urls:
        out = F.when(~absolute_url(c), out)
    return out


def normalize_device(c: Column, devices: Sequence[str] = DEFAULT_DEVICES) -> Column:
    """Strip and lower-case; null unless one of the known devices."""
    return F.regexp_substr(F.lower(strip_ws(c)), F.lit(rf"^(?:{_alternatives(devices)})\z"))


def collapse_ws(c: Column) -> Column:
    """Lower-case, strip, and make inner white-space runs one space."""
    return F.regexp_replace(F.lower(strip_ws(c)), WS_RUN_PATTERN, " ")
