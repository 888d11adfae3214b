"""Internal links of the notes corpus: extraction, resolution, graph and backlinks.

Links are resolved with the site's "shortest path" rule: a bare name that
matches exactly one document's last slug segment links to that document;
anything else is read as a path from the corpus root (or from the source's
folder for './' and '../' targets). Name uniqueness comes from a grouped
count of base names joined to the links, so no step compares all pairs of
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.slugs import anchor, base_name, safe_url_decode, simplify_slug, slugify_file_path
from weblens.operators.corpus import code_free
from weblens.session import cut_lineage

# Wiki links [[target#heading|alias]] and Markdown links [text](target),
# not preceded by '!' (embeds and images).
_LINK = r"(?<!!)(\[\[[^\[\]\n]+\]\]|\[[^\[\]\n]*\]\([^()\s]*(?:[ \t]+\"[^\"\n]*\")?\))"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _fold_dots(path: Column) -> Column:
    """Resolve '.' and '..' segments of a '/'-separated path."""
    segs = F.split(path, "/")
    folded = F.aggregate(
        segs, F.array().cast("array<string>"),
        lambda acc, s: F.when((s == ".") | (s == ""), acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))))
    return F.array_join(folded, "/")


def occurrences(pub: DataFrame) -> DataFrame:
    """Every internal link occurrence of published documents, in text order.

    Columns: src_slug (full), src (simple), ord (1-based), target (as
    written), path (resolved, simplified, before the shortest-name rule),
    relative (bool), anchor ('' or '#slugged-anchor').
    """
    found = pub.select(
        F.col("slug").alias("src_slug"), "file_path",
        F.posexplode(F.regexp_extract_all(code_free(F.col("body_text")), F.lit(_LINK), 1)).alias("_p", "m"))
    wiki = F.col("m").startswith("[[")
    target = F.when(wiki, F.substring_index(F.regexp_extract("m", r"^\[\[(.*)\]\]$", 1), "|", 1)).otherwise(
        F.regexp_extract("m", r"\]\(([^()\s]*)", 1))
    occ = found.withColumn("target", F.trim(target)).where(
        (F.col("target") != "") & ~F.col("target").startswith("#") & ~F.col("target").rlike(_SCHEME))
    occ = occ.withColumn("ord", F.row_number().over(
        Window.partitionBy("src_slug").orderBy("file_path", "_p")).cast("long"))
    dec = safe_url_decode(F.col("target"))
    path = F.substring_index(dec, "#", 1)
    anc = F.when(dec.contains("#"), F.concat(F.lit("#"), anchor(F.regexp_extract(dec, "#(.*)$", 1)))) \
        .otherwise(F.lit(""))
    path = F.regexp_replace(path, r"\.md$", "")
    relative = path.rlike(r"^\.\.?/")
    folder = F.regexp_replace(F.col("src_slug"), r"/?[^/]*$", "")
    joined = F.when(relative, _fold_dots(F.concat_ws("/", folder, path))).otherwise(path)
    resolved = simplify_slug(slugify_file_path(joined))
    return occ.select(
        "src_slug", simplify_slug(F.col("src_slug")).alias("src"), "ord", "target",
        resolved.alias("path"), relative.alias("relative"), anc.alias("anchor"))


def unique_names(pub: DataFrame) -> DataFrame:
    """Base names carried by exactly one published document, with its slug."""
    return (pub.groupBy(base_name(F.col("slug")).alias("name"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("slug").alias("match_slug"))
            .where(F.col("_n") == 1).drop("_n"))


STRATEGIES = ("shortest", "absolute", "relative")


def resolve(pub: DataFrame, strategy: str = "shortest", names: DataFrame | None = None) -> DataFrame:
    """Occurrences with ``dst`` (simple slug) and the ``url`` the site emits.

    shortest: a bare name matching exactly one document's file name links to
    it, anything else is a path from the root; absolute: always a path from
    the root; relative: the target as written, made relative ('./d').
    ``names`` holds the unique names of the whole site if ``pub`` is only a part of it.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    occ = occurrences(pub)
    depth = F.size(F.split("src_slug", "/")) - 1
    root = F.when(depth > 0, F.repeat(F.lit("../"), depth)).otherwise(F.lit("./"))
    if strategy == "shortest":
        names = unique_names(pub) if names is None else names
        occ = occ.join(names, (~occ["relative"]) & (occ["path"] == names["name"]), "left")
        dst = F.when(F.col("match_slug").isNotNull(), simplify_slug(F.col("match_slug"))).otherwise(F.col("path"))
    else:
        dst = F.col("path")
    if strategy == "relative":
        written = F.regexp_replace(F.regexp_replace(safe_url_decode(F.substring_index("target", "#", 1)),
                                                    r"\.md$", ""), r"(^|/)index$", "$1")
        rel = slugify_file_path(written)
        url = F.concat(F.when(rel.startswith("."), rel).otherwise(F.concat(F.lit("./"), rel)), F.col("anchor"))
    else:
        url = F.concat(root, F.when(dst == "/", F.lit("")).otherwise(dst), F.col("anchor"))
    return occ.select("src_slug", "src", "ord", "target", dst.alias("dst"), url.alias("url"), "path", "relative")


def doc_links(resolved: DataFrame) -> DataFrame:
    """Distinct (src, dst) internal links."""
    return resolved.select("src", "dst").distinct()


def graph_edges(links: DataFrame, doc_tags: DataFrame, pub_slugs: DataFrame,
                show_tags: bool = True) -> DataFrame:
    """Link edges between existing documents plus document → 'tags/<tag>' edges.

    ``pub_slugs`` has (slug, simple_slug) of published documents. A pair that
    is both, as a note below 'tags/' can be, counts as a link.
    """
    nodes = pub_slugs.select(F.col("simple_slug").alias("dst")).distinct()
    link_edges = links.join(nodes, "dst", "left_semi").select("src", "dst", F.lit("link").alias("kind"))
    if not show_tags:
        return link_edges
    tag_edges = doc_tags.join(pub_slugs, "slug").select(
        F.col("simple_slug").alias("src"), F.concat(F.lit("tags/"), F.col("tag")).alias("dst"),
        F.lit("tag").alias("kind"))
    return link_edges.unionByName(tag_edges).groupBy("src", "dst").agg(F.min("kind").alias("kind"))


def broken_links(links: DataFrame, pub_slugs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Links whose target is neither a published document nor an alias."""
    known = pub_slugs.select(F.col("simple_slug").alias("dst")).unionByName(
        aliases.select(F.col("alias_slug").alias("dst")))
    return links.join(known, "dst", "left_anti").select("src", "dst").distinct()


def backlinks(edges: DataFrame, pub_slugs: DataFrame) -> DataFrame:
    """For each published document, the sorted sources linking to it."""
    inbound = edges.where(F.col("kind") == "link").groupBy(F.col("dst").alias("slug")).agg(
        F.array_sort(F.collect_set("src")).alias("sources"))
    docs = pub_slugs.select(F.col("simple_slug").alias("slug")).distinct()
    out = docs.join(inbound, "slug", "left").withColumn(
        "sources", F.coalesce(F.col("sources"), F.array().cast("array<string>")))
    return out.select("slug", "sources", F.size("sources").cast("long").alias("n_sources"))


def orphans(back: DataFrame, links: DataFrame) -> DataFrame:
    """Published documents no other document links to, with their out-link count."""
    lonely = back.where(F.size(F.array_remove("sources", F.col("slug"))) == 0).select("slug")
    out = links.groupBy(F.col("src").alias("slug")).agg(F.count_distinct("dst").alias("out_links"))
    return lonely.join(out, "slug", "left").select(
        "slug", F.coalesce(F.col("out_links"), F.lit(0)).cast("long").alias("out_links"))


def node_degree(edges: DataFrame, pub_slugs: DataFrame) -> DataFrame:
    """Distinct edges touching each node; a self-loop counts once."""
    e = edges.select("src", "dst").distinct()
    touch = e.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"))
    deg = touch.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    nodes = pub_slugs.select(F.col("simple_slug").alias("node")).unionByName(
        e.where(F.col("dst").startswith("tags/")).select(F.col("dst").alias("node"))).distinct()
    return nodes.join(deg, "node", "left").select(
        "node", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree"))


def neighbourhood(edges: DataFrame, nodes: DataFrame, start: DataFrame, depth: int = 1) -> DataFrame:
    """Nodes within ``depth`` undirected hops of the start node(s), with hop counts.

    A breadth-first search as a loop of frontier joins: each hop joins the
    new frontier to the edge list, and a node keeps its fewest hops. With
    ``depth < 0`` it returns every node, unreachable ones with null hops. It
    ends when the frontier is empty. Each hop is stored with checkpoint(), so
    a hop's plan holds one join with the edges, however long the search is.
    """
    und = cut_lineage(edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("e")).select("e.*").distinct())
    seen = cut_lineage(start.select("node").join(nodes, "node", "left_semi").select(
        "node", F.lit(0).cast("long").alias("hops")))
    hop = 0
    while depth < 0 or hop < depth:
        ends = seen.where(F.col("hops") == hop).join(und, F.col("node") == und["a"]).select(
            F.col("b").alias("node"), F.lit(hop + 1).cast("long").alias("hops"))
        seen = cut_lineage(seen.unionByName(ends).groupBy("node").agg(F.min("hops").alias("hops")))
        hop += 1
        if seen.where(F.col("hops") == hop).isEmpty():
            break
    return nodes.join(seen, "node", "left").select("node", "hops") if depth < 0 else seen
