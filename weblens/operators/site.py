"""Site tables built from the published notes: aliases, tag pages, folder pages,
recent notes, the content index, the sitemap and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.slugs import simplify_slug, slugify_file_path, uri_encode
from weblens.operators.corpus import code_free, modified_col, ordered_tags

SUMMARY_TARGET = 150
SUMMARY_MAX = 300


def alias_redirects(pub: DataFrame) -> DataFrame:
    """Alias and permalink → canonical slug; kind 'alias' wins over 'permalink'."""
    a = pub.select(F.explode(F.coalesce("aliases", F.array().cast("array<string>"))).alias("_a"), "slug")
    a = a.select(
        slugify_file_path(F.when(F.col("_a").endswith(".md"), F.col("_a"))
                          .otherwise(F.concat("_a", F.lit(".md")))).alias("alias_slug"),
        F.col("slug").alias("target"), F.lit("alias").alias("kind"))
    p = pub.where(F.trim(F.col("permalink")) != "").select(
        F.col("permalink").alias("alias_slug"), F.col("slug").alias("target"),
        F.lit("permalink").alias("kind"))
    return a.unionByName(p).where(F.col("alias_slug") != "").groupBy("alias_slug", "target").agg(
        F.min("kind").alias("kind"))


def tag_index(doc_tags: DataFrame, pub_slugs: DataFrame) -> DataFrame:
    """Every tag and tag prefix with the sorted simple slugs carrying it."""
    t = doc_tags.join(pub_slugs, "slug").select("simple_slug", F.split("tag", "/").alias("_p"))
    prefixes = t.select(
        "simple_slug",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("_p")),
                              lambda n: F.array_join(F.slice("_p", 1, n), "/"))).alias("tag"))
    g = prefixes.groupBy("tag").agg(F.array_sort(F.collect_set("simple_slug")).alias("slugs"))
    return g.select("tag", F.size("slugs").cast("long").alias("docs"), "slugs")


def folder_rollup(pub: DataFrame) -> DataFrame:
    """Folder pages: direct child documents and folders, totals and newest change; notes that share a slug all count."""
    d = pub.select("slug", modified_col().alias("modified"))
    d = d.withColumn("_seg", F.split("slug", "/"))
    anc = d.select(
        "slug", "modified", "_seg",
        F.explode(F.transform(F.sequence(F.lit(0), F.size("_seg") - 1),
                              lambda n: F.array_join(F.slice("_seg", 1, n), "/"))).alias("folder"))
    totals = anc.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_docs_total"), F.max("modified").alias("latest_modified"))
    parent = F.array_join(F.slice("_seg", 1, F.size("_seg") - 1), "/")
    docs = d.where(F.element_at("_seg", -1) != "index").groupBy(parent.alias("folder")).agg(
        F.count(F.lit(1)).alias("child_docs"))
    fseg = F.split("folder", "/")
    sub = totals.where(F.col("folder") != "").select(
        F.array_join(F.slice(fseg, 1, F.size(fseg) - 1), "/").alias("folder"),
        F.col("folder").alias("_child"))
    subs = sub.groupBy("folder").agg(F.count_distinct("_child").alias("child_folders"))
    out = totals.join(docs, "folder", "left").join(subs, "folder", "left")
    return out.select(
        "folder", F.coalesce("child_docs", F.lit(0)).cast("long").alias("child_docs"),
        F.coalesce("child_folders", F.lit(0)).cast("long").alias("child_folders"),
        F.col("n_docs_total").cast("long"), "latest_modified")


def breadcrumbs(pub: DataFrame) -> DataFrame:
    """Each published document's ancestry: (slug, crumbs) with crumbs the folder
    prefixes from the root ('' first) down to the document's own folder."""
    seg = F.split("slug", "/")
    crumbs = F.transform(F.sequence(F.lit(0), F.size(seg) - 1), lambda n: F.array_join(F.slice(seg, 1, n), "/"))
    crumbs = F.when(F.element_at(seg, -1) == "index", F.slice(crumbs, 1, F.size(seg) - 1)).otherwise(crumbs)
    return pub.select("slug", "title", crumbs.alias("crumbs"))


def recent_notes(pub: DataFrame, k: int = 3) -> DataFrame:
    """First k documents, newest modified first, undated last; ties by title, slug."""
    j = pub.select("slug", "title", modified_col().alias("modified"))
    order = [F.col("modified").desc_nulls_last(), F.lower("title"), F.col("slug")]
    top = j.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "slug", "title", "modified")


def plain_text(body: Column) -> Column:
    """Readable text of a Markdown body: markup removed, link texts kept."""
    s = code_free(body)
    s = F.regexp_replace(s, r"!\[\[[^\]]*\]\]", "")
    s = F.regexp_replace(s, r"!\[[^\]]*\]\([^)]*\)", "")
    s = F.regexp_replace(s, r"\[\[([^\]|]*\|)?([^\]]*)\]\]", "$2")
    s = F.regexp_replace(s, r"\[([^\]]*)\]\([^)]*\)", "$1")
    s = F.regexp_replace(s, r"(?m)^#{1,6}[ \t]+", "")
    s = F.regexp_replace(s, r"(?m)^[ \t]*(?:[-*+]|\d+\.)[ \t]+", "")
    s = F.regexp_replace(s, r"(\*\*|__|\*|_|~~)(\S[^*_~]*?)\1", "$2")
    s = F.regexp_replace(s, r"(?U)[ \t]+", " ")
    return F.regexp_replace(F.regexp_replace(s, r"\n{3,}", "\n\n"), r"(?U)^\s+|\s+\z", "")


def _url_text(s: Column) -> Column:
    """URLs shortened to host and path."""
    return F.regexp_replace(s, r"https?://([^/\s?#]+)([^\s?#]*)[^\s]*", "$1$2")


def summary(description_raw: Column, text: Column) -> Column:
    """Header description, else whole sentences up to 150 characters (at least
    one), cut at 300 characters with '...'."""
    flat = F.trim(F.regexp_replace(_url_text(text), r"(?U)\s+", " "))
    sentences = F.split(flat, r"(?<=[.!?])\s+")
    # The first sentence that doesn't fit ends the summary, so its text never jumps.
    def add(state: Column, sentence: Column) -> Column:
        taken = state["text"]
        fits = ~state["full"] & ((taken == "") | (F.length(taken) + F.length(sentence) + 1 <= SUMMARY_TARGET))
        longer = F.when(taken == "", sentence).otherwise(F.concat_ws(" ", taken, sentence))
        return F.struct(F.when(fits, longer).otherwise(taken).alias("text"), (~fits).alias("full"))

    acc = F.aggregate(sentences, F.struct(F.lit("").alias("text"), F.lit(False).alias("full")), add, lambda a: a["text"])
    cut = F.when(F.length(acc) > SUMMARY_MAX,
                 F.concat(F.substring(acc, 1, SUMMARY_MAX), F.lit("..."))).otherwise(acc)
    return F.coalesce(F.when(F.trim(description_raw) != "", F.trim(description_raw)), cut)


def searchable(pub: DataFrame) -> DataFrame:
    """What a search looks through in each published document: title, plain text, and tags; file_path and modified_at stay."""
    return pub.select("slug", "file_path", "modified_at", "title", plain_text(F.col("body_text")).alias("content"),
                      ordered_tags(pub).alias("tags"))


def content_index(pub: DataFrame, links: DataFrame) -> DataFrame:
    """One record per published document for search and listings.

    Tags are header tags then inline ones; ``links`` has (src, dst) with src
    the simple slug; date is the modified date.
    """
    base = pub.select("slug", "file_path", "title", "body_text", "description_raw",
                      simplify_slug(F.col("slug")).alias("_simple"),
                      ordered_tags(pub).alias("tags"), modified_col().alias("date"))
    lk = links.groupBy(F.col("src").alias("_simple")).agg(F.array_sort(F.collect_set("dst")).alias("links"))
    j = base.join(lk, "_simple", "left")
    text = plain_text(F.col("body_text"))
    return j.select(
        "slug", "file_path", "title",
        F.coalesce("links", F.array().cast("array<string>")).alias("links"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        "date", text.alias("content"), summary(F.col("description_raw"), text).alias("description"))


def page_url(simple: Column, base: str) -> Column:
    """Public URL of a page, given by its simple slug."""
    return F.when(simple == "/", F.lit(f"https://{base}/")).otherwise(F.concat(F.lit(f"https://{base}/"), uri_encode(simple)))


def sitemap(index: DataFrame, base: str) -> DataFrame:
    """Public URL and last modification of every published page; notes that share a page have one row, with their latest date."""
    return index.groupBy(page_url(simplify_slug(F.col("slug")), base).alias("loc")).agg(
        F.date_format(F.max("date"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("lastmod"))
