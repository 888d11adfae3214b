"""Slug, anchor and URL expressions for the notes corpus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a sitemap URL keeps unencoded besides letters and digits
# (the encodeURI reserved and unreserved sets), with their %-escapes.
_URI_KEEP = {
    "%3B": ";", "%2C": ",", "%2F": "/", "%3F": "?", "%3A": ":", "%40": "@", "%26": "&",
    "%3D": "=", "%2B": "+", "%24": "$", "%21": "!", "%7E": "~", "%27": "'", "%28": "(",
    "%29": ")", "%23": "#",
}


def slug_segments(c: Column) -> Column:
    """Per-segment slug rules on a '/'-separated path.

    Every white-space character becomes '-', '&' becomes '-and-', '%'
    becomes '-percent', '?' and '#' are removed, a trailing '/' is dropped.
    """
    s = F.regexp_replace(c, r"(?U)\s", "-")
    s = F.regexp_replace(s, "&", "-and-")
    s = F.regexp_replace(s, "%", "-percent")
    s = F.regexp_replace(s, r"[?#]", "")
    return F.regexp_replace(s, "/$", "")


def slugify_file_path(c: Column) -> Column:
    """Full slug of a path: no leading/trailing '/', no '.md', slug rules, '_index' → 'index'."""
    s = F.regexp_replace(c, r"^/+|/+$", "")
    s = F.regexp_replace(s, r"\.(md|html)$", "")
    s = slug_segments(s)
    return F.regexp_replace(s, r"(^|/)_index$", "$1index")


def doc_slug(file_path: Column, root: str = "content") -> Column:
    """Slug of a corpus file: the path below ``root`` through slugify_file_path."""
    return slugify_file_path(F.regexp_replace(file_path, rf"^{root}/", ""))


def simplify_slug(slug: Column) -> Column:
    """Drop a final 'index' segment and outer slashes; '' becomes '/'."""
    s = F.regexp_replace(slug, r"(^|/)index$", "$1")
    s = F.regexp_replace(s, r"^/+|/+$", "")
    return F.when(s == "", F.lit("/")).otherwise(s)


def base_name(slug: Column) -> Column:
    """Last '/'-separated segment."""
    return F.element_at(F.split(slug, "/"), -1)


def slug_tag(tag: Column) -> Column:
    """Tag slug: slug rules applied to each '/' segment."""
    return slug_segments(tag)


def anchor(text: Column) -> Column:
    """Heading anchor: lower-case, keep letters, marks, digits, '-', '_' and space; spaces → '-'."""
    s = F.lower(F.trim(text))
    s = F.regexp_replace(s, r"[^\p{L}\p{M}\p{N}\-_ ]", "")
    return F.regexp_replace(s, " ", "-")


def uri_encode(c: Column) -> Column:
    """Percent-encode as UTF-8, keeping letters, digits and the URI-safe set."""
    s = F.regexp_replace(F.url_encode(c), r"\+", "%20")
    for esc, ch in _URI_KEEP.items():
        s = F.replace(s, F.lit(esc), F.lit(ch))
    return s


def safe_url_decode(c: Column) -> Column:
    """Decode %XX escapes; a '%' not followed by two hex digits and '+' stay as text.

    If the escapes do not form valid UTF-8, the raw text is kept.
    """
    protected = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(F.replace(protected, F.lit("+"), F.lit("%2B"))), c)
