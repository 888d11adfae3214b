"""Notes corpus: scan, slugs, front matter, dates, reading time, outline, tags.

Input is a (file_path, text, modified_at) table, one row per Markdown file.
Extraction is done with regular expressions on text with code removed,
which approximates a Markdown parser's view. The only Python step is the
front-matter parser: it receives just the header block of each document,
in Arrow batches, and returns a typed struct.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.functions.slugs import anchor, base_name, doc_slug, simplify_slug, slug_tag
from weblens.functions.timestamps import parse_iso_utc

# Folder names that are never published.
IGNORED_SEGMENTS = ("private", "templates", ".obsidian")

_YAML_HEADER = r"(?s)\A---[ \t]*\r?\n(.*?)(?:\r?\n)?(?m:^)---[ \t]*(?:\r?\n|\z)"
_TOML_HEADER = r"(?s)\A\+\+\+[ \t]*\r?\n(.*?)(?:\r?\n)?(?m:^)\+\+\+[ \t]*(?:\r?\n|\z)"
_ANY_HEADER = r"(?s)\A(?:---|\+\+\+)[ \t]*\r?\n.*?(?m:^)(?:---|\+\+\+)[ \t]*(?:\r?\n|\z)"
# A fence ends at a run of at least as many marks as it began with.
_FENCE = r"(?ms)^[ \t]*(`{3,}+|~{3,}+)[^\n]*\n.*?(?:^[ \t]*\1[`~]*[ \t]*$|\z)"
_INLINE_CODE = r"`[^`\n]*`"


def scan(docs: DataFrame, root: str = "content") -> DataFrame:
    """Markdown documents outside ignored folders, keyed by slug.

    body_text is the text with outer white space removed, then every
    '%%…%%' comment (shortest match, across lines) removed.
    """
    ignored = "|".join(re.escape(s) for s in IGNORED_SEGMENTS)
    keep = F.col("file_path").endswith(".md") & ~F.col("file_path").rlike(rf"(^|/)({ignored})(/|$)")
    body = F.regexp_replace(F.regexp_replace(F.col("text"), r"(?U)^\s+|\s+\z", ""), r"(?s)%%.*?%%", "")
    return docs.where(keep).select(
        "file_path", doc_slug(F.col("file_path"), root).alias("slug"), body.alias("body_text"),
        "modified_at")


def slugs(scanned: DataFrame) -> DataFrame:
    """Full slug, simplified slug and base name per document."""
    return scanned.select("file_path", "slug", simplify_slug(F.col("slug")).alias("simple_slug"),
                          base_name(F.col("slug")).alias("base_name"))


def strip_header(body: Column) -> Column:
    """Body without its YAML or TOML header block."""
    return F.regexp_replace(body, _ANY_HEADER, "")


def code_free(body: Column) -> Column:
    """Body without header, fenced code blocks and inline code."""
    return F.regexp_replace(F.regexp_replace(strip_header(body), _FENCE, ""), _INLINE_CODE, "")


# --- front matter --------------------------------------------------------------

FRONT_MATTER_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("draft", T.BooleanType()),
    T.StructField("publish", T.BooleanType()),
    T.StructField("created_raw", T.StringType()),
    T.StructField("modified_raw", T.StringType()),
    T.StructField("published_raw", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("description_raw", T.StringType()),
])


def _json_schema_loader():
    """A YAML loader with the JSON schema: only true/false, null and JSON numbers are typed."""
    import yaml

    class Loader(yaml.SafeLoader):
        pass

    Loader.yaml_implicit_resolvers = {}
    Loader.add_implicit_resolver("tag:yaml.org,2002:bool", re.compile(r"^(?:true|false)$"), list("tf"))
    Loader.add_implicit_resolver("tag:yaml.org,2002:null", re.compile(r"^(?:null|~|)$"), ["n", "~", ""])
    Loader.add_implicit_resolver("tag:yaml.org,2002:int", re.compile(r"^-?(?:0|[1-9][0-9]*)$"),
                                 list("-0123456789"))
    Loader.add_implicit_resolver(
        "tag:yaml.org,2002:float",
        re.compile(r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?$"), list("-0123456789"))
    return Loader


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (_dt.date, _dt.datetime, _dt.time)):
        return v.isoformat()
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, default=str, ensure_ascii=False)


def _first(d: dict, *keys):
    for k in keys:
        if d.get(k) is not None:
            return d[k]
    return None


def _segment_slug(s: str) -> str:
    s = re.sub(r"\s", "-", s)
    s = s.replace("&", "-and-").replace("%", "-percent")
    return re.sub(r"[?#]", "", s)


def _tag_slug(s: str) -> str:
    return re.sub(r"/$", "", "/".join(_segment_slug(p) for p in s.split("/")))


def _list_field(v, slug: bool) -> list[str] | None:
    if v is None:
        return None
    items = v if isinstance(v, list) else str(v).split(",") if isinstance(v, (str, int, float)) else []
    out: list[str] = []
    for x in items:
        if isinstance(x, bool) or not isinstance(x, (str, int, float)):
            continue
        t = str(x).strip()
        if slug:
            t = _tag_slug(t)
        if t and t not in out:
            out.append(t)
    return out


def _parse_header(kind: str | None, header: str | None) -> dict:
    if kind is None or header is None:
        return {"ok": True, "draft": False, "publish": False}
    try:
        if kind == "yaml":
            import yaml

            data = yaml.load(header, Loader=_LOADER[0]) if header.strip() else {}
        else:
            import tomllib

            data = tomllib.loads(header)
    except Exception:
        return {"ok": False}
    if data is None:
        data = {}
    if not isinstance(data, dict):
        return {"ok": False}
    title = _text(data.get("title"))

    def truthy(v):
        return v is True or v == "true"
    created = _first(data, "created", "date")
    modified = _first(data, "modified", "lastmod", "updated", "last-modified")
    return {
        "ok": True,
        "title": title,
        "tags": _list_field(_first(data, "tags", "tag"), slug=True),
        "aliases": _list_field(_first(data, "aliases", "alias"), slug=False),
        "draft": truthy(data.get("draft")),
        "publish": truthy(data.get("publish")),
        "created_raw": _text(created),
        "modified_raw": _text(modified if modified is not None else created),
        "published_raw": _text(_first(data, "published", "publishDate", "date")),
        "permalink": _text(data.get("permalink")),
        "description_raw": _text(data.get("description")),
    }


_LOADER: list = []

# Ship this module's parser with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(FRONT_MATTER_TYPE)
def _front_matter_udf(kind: pd.Series, header: pd.Series) -> pd.DataFrame:
    if not _LOADER:
        _LOADER.append(_json_schema_loader())
    rows = [_parse_header(k if isinstance(k, str) else None, h if isinstance(h, str) else None)
            for k, h in zip(kind, header)]
    cols = [f.name for f in FRONT_MATTER_TYPE.fields]
    return pd.DataFrame([[r.get(c) for c in cols] for r in rows], columns=cols)


# Spark would parse every header again to filter by one of its fields, were the parser deterministic to it.
_parse_headers = _front_matter_udf.asNondeterministic()

HEADER_COLUMNS = ("title", "tags", "aliases", "draft", "publish", "created_raw", "modified_raw", "published_raw",
                  "permalink", "description_raw")


def with_front_matter(scanned: DataFrame) -> DataFrame:
    """``scanned`` with the header fields of each document; the title falls back to the file name.

    The header block is cut out on the JVM side, so only headers travel to
    Python; the text stays where it is. Unparseable headers give nulls
    except the title.
    """
    yaml_h = F.regexp_extract("body_text", _YAML_HEADER, 1)
    toml_h = F.regexp_extract("body_text", _TOML_HEADER, 1)
    is_yaml = F.col("body_text").rlike(_YAML_HEADER)
    is_toml = F.col("body_text").rlike(_TOML_HEADER)
    kind = F.when(is_yaml, F.lit("yaml")).when(is_toml, F.lit("toml"))
    header = F.when(is_yaml, yaml_h).when(is_toml, toml_h)
    stem = F.regexp_replace(F.element_at(F.split("file_path", "/"), -1), r"\.md$", "")
    title = F.coalesce(F.when(F.trim(F.col("fm.title")) != "", F.col("fm.title")), stem)
    return scanned.withColumn("fm", _parse_headers(kind, header)).select(
        *scanned.columns, title.alias("title"), *[f"fm.{c}" for c in HEADER_COLUMNS[1:]])


def published(parsed: DataFrame, explicit_publish: bool = False) -> DataFrame:
    """Documents the site publishes: all but drafts (or only ``publish`` ones)."""
    if explicit_publish:
        return parsed.where(F.coalesce("publish", F.lit(False)))
    return parsed.where(~F.coalesce("draft", F.lit(False)))


# --- dates, reading time, outline, tags ----------------------------------------

_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def parse_doc_date(raw: Column) -> Column:
    """Header date text to a UTC timestamp; not a date, or the epoch, gives null."""
    s = F.regexp_replace(F.trim(raw), r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=Z|[+-]|\z)", "$1:00")
    ts = F.when(s.rlike(_DATE_ONLY), parse_iso_utc(F.concat(s, F.lit("T00:00:00Z")))).otherwise(
        parse_iso_utc(s))
    return F.when(F.unix_micros(ts) != 0, ts)


def created_col() -> Column:
    """Header created date, else the file's modification time."""
    return F.when(F.col("created_raw").isNull(), F.col("modified_at")).otherwise(
        parse_doc_date(F.col("created_raw")))


def modified_col() -> Column:
    """Header modified date (created as fallback), else the file's modification time."""
    return F.when(F.col("modified_raw").isNull(), F.col("modified_at")).otherwise(
        parse_doc_date(F.col("modified_raw")))


def dates(pub: DataFrame) -> DataFrame:
    """created, modified and published per document; file time as fallback."""
    return pub.select("slug", created_col().alias("created"), modified_col().alias("modified"),
                      parse_doc_date(F.col("published_raw")).alias("published"),
                      created_col().alias("date"))


def reading_time(scanned: DataFrame, words_per_minute: int = 200) -> DataFrame:
    """Words (runs of non-space) after the header, and minutes rounded up."""
    words = F.regexp_count(strip_header(F.col("body_text")), F.lit(r"(?U)\S+")).cast("long")
    return scanned.select("slug", words.alias("words"),
                          F.ceil(words / F.lit(float(words_per_minute))).cast("long").alias("minutes"))


_HEADING = r"(?m)^(#{1,6})[ \t]+(.*?)(?:[ \t]+#+)?[ \t]*$"


def table_of_contents(scanned: DataFrame, max_depth: int = 3, min_entries: int = 2) -> DataFrame:
    """Headings to ``max_depth`` with relative depth, text and a unique anchor."""
    text = F.regexp_replace(strip_header(F.col("body_text")), _FENCE, "")
    h = scanned.select(
        "slug", "file_path",
        F.posexplode(F.arrays_zip(
            F.regexp_extract_all(text, F.lit(_HEADING), 1).alias("hashes"),
            F.regexp_extract_all(text, F.lit(_HEADING), 2).alias("text"))).alias("pos", "h"))
    h = h.select("slug", "file_path", "pos", F.length("h.hashes").alias("level"), F.trim("h.text").alias("text"))
    h = h.withColumn("_a", anchor(F.col("text")))
    dup = F.row_number().over(Window.partitionBy("file_path", "_a").orderBy("pos")) - 1
    h = h.withColumn("anchor", F.when(dup == 0, F.col("_a")).otherwise(F.concat_ws("-", "_a", dup.cast("string"))))
    kept = h.where(F.col("level") <= max_depth)
    per_doc = Window.partitionBy("file_path")
    kept = kept.withColumn("_n", F.count(F.lit(1)).over(per_doc)).withColumn(
        "_min", F.min("level").over(per_doc)).where(F.col("_n") >= min_entries)
    return kept.select(
        "slug", F.row_number().over(per_doc.orderBy("pos")).cast("long").alias("ord"),
        (F.col("level") - F.col("_min")).cast("int").alias("depth"), "text", "anchor")


_INLINE_TAG = r"(?m)(?:^|(?<=[ \t]))#([\p{L}\p{M}\p{N}_\-]+(?:/[\p{L}\p{M}\p{N}_\-]+)*)"


def inline_tags(body: Column) -> Column:
    """Inline #tags in body order, outside code; numeric-only tags skipped, slugged."""
    found = F.regexp_extract_all(code_free(body), F.lit(_INLINE_TAG), 1)
    found = F.filter(found, lambda t: ~t.rlike(r"^[0-9/]+$"))
    return F.transform(found, lambda t: slug_tag(t))


def tags(pub: DataFrame) -> DataFrame:
    """One row per distinct (slug, tag); source 'header' if any note of this slug has it in its header, else 'inline'."""
    header = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    inline = inline_tags(F.col("body_text"))
    base = pub.select("slug", header.alias("_h"), inline.alias("_i"))
    rows = base.select("slug", "_h", F.explode(F.array_union("_h", "_i")).alias("tag"))
    source = F.when(F.array_contains("_h", F.col("tag")), F.lit("header")).otherwise(F.lit("inline"))
    return rows.where(F.col("tag") != "").groupBy("slug", "tag").agg(F.min(source).alias("source"))


def ordered_tags(pub: DataFrame) -> Column:
    """Header tags in order, then inline tags in body order, distinct."""
    header = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return F.filter(F.array_distinct(F.concat(header, inline_tags(F.col("body_text")))), lambda t: t != "")
