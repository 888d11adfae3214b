"""Graph, backlink, tag and folder jobs against a brute-force computation in Python.

The inputs (published slugs, resolved links, tags, aliases, dates) are
collected from the sf0.01 notes; the site-wide tables are recomputed here
with plain loops and compared with the Spark jobs.
"""

import datetime as dt
import os
from collections import defaultdict


from weblens import catalog
from weblens.operators import corpus, links as link_graph, site


def _simple(slug):
    parts = slug.split("/")
    if parts[-1] == "index":
        parts = parts[:-1]
    s = "/".join(parts).strip("/")
    return s or "/"


def test_graph_tables(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    pub = catalog._pub(spark, d)
    slugs = [r.slug for r in pub.select("slug").collect()]
    simple = {_simple(s) for s in slugs}
    links = {(r.src, r.dst) for r in catalog.doc_links(spark, d).collect()}
    tags = {(r.slug, r.tag) for r in corpus.tags(pub).collect()}
    aliases = {r.alias_slug for r in catalog.alias_redirects(spark, d).collect()}

    edges = {(s, t, "link") for s, t in links if t in simple}
    edges |= {(_simple(s), "tags/" + t, "tag") for s, t in tags}
    got_edges = {(r.src, r.dst, r.kind) for r in catalog.graph_edges(spark, d).collect()}
    assert got_edges == edges

    broken = {(s, t) for s, t in links if t not in simple and t not in aliases}
    assert {(r.src, r.dst) for r in catalog.broken_links(spark, d).collect()} == broken

    back = defaultdict(set)
    for s, t, k in edges:
        if k == "link":
            back[t].add(s)
    got_back = {r.slug: r.sources for r in catalog.backlinks(spark, d).collect()}
    assert got_back == {n: sorted(back.get(n, set())) for n in simple}

    out = defaultdict(set)
    for s, t in links:
        out[s].add(t)
    orphans = {n: len(out.get(n, ())) for n in simple if not (back.get(n, set()) - {n})}
    assert {r.slug: r.out_links for r in catalog.orphan_docs(spark, d).collect()} == orphans

    deg = defaultdict(int)
    for s, t in {(s, t) for s, t, _ in edges}:
        deg[s] += 1
        if t != s:
            deg[t] += 1
    nodes = simple | {t for _, t, k in edges if k == "tag"}
    assert {r.node: r.degree for r in catalog.node_degree(spark, d).collect()} == {n: deg.get(n, 0) for n in nodes}

    tag_docs = defaultdict(set)
    for s, t in tags:
        parts = t.split("/")
        for i in range(1, len(parts) + 1):
            tag_docs["/".join(parts[:i])].add(_simple(s))
    got_tags = {r.tag: (r.docs, r.slugs) for r in catalog.tag_index(spark, d).collect()}
    assert got_tags == {t: (len(v), sorted(v)) for t, v in tag_docs.items()}


def test_folder_rollup(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    pub = catalog._pub(spark, d)
    rows = pub.select("slug", corpus.modified_col().alias("m")).collect()
    total, latest, child_docs, child_folders = defaultdict(int), {}, defaultdict(int), defaultdict(set)
    for r in rows:
        parts = r.slug.split("/")
        for i in range(len(parts)):
            f = "/".join(parts[:i])
            total[f] += 1
            if r.m is not None and (f not in latest or latest[f] is None or r.m > latest[f]):
                latest[f] = r.m
            latest.setdefault(f, None)
            if i >= 1:
                child_folders["/".join(parts[:i - 1])].add(f)
        if parts[-1] != "index":
            child_docs["/".join(parts[:-1])] += 1
    got = {r.folder: (r.child_docs, r.child_folders, r.n_docs_total, r.latest_modified)
           for r in catalog.folder_rollup(spark, d).collect()}
    want = {f: (child_docs.get(f, 0), len(child_folders.get(f, ())), total[f], latest[f]) for f in total}
    assert got == want


def test_neighbourhood_of_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("n00", "n02")],
                                  "src string, dst string")
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(21)] + [("far",)], "node string")
    start = spark.createDataFrame([("n00",)], "node string")
    two = {r.node: r.hops for r in link_graph.neighbourhood(edges, nodes, start, 2).collect()}
    assert two == {"n00": 0, "n01": 1, "n02": 1, "n03": 2}
    every = link_graph.neighbourhood(edges, nodes, start, -1)
    assert every._jdf.queryExecution().executedPlan().toString().count("Join") <= 2
    hops = {r.node: r.hops for r in every.collect()}
    assert hops == {"n00": 0, "n01": 1, "far": None} | {f"n{i:02d}": i - 1 for i in range(2, 21)}


def test_notes_that_share_a_slug(spark):
    """Made-up notes: two files become the page 'a/same-name', and one lies where the page of tag 'x' is."""
    rows = [("content/a/same name.md", "---\ntags: [x]\nmodified: 2025-01-02\n---\n[[tags/x]]"),
            ("content/a/same-name.md", "---\nmodified: 2025-03-04\n---\nText #x [[tags/x]]"),
            ("content/tags/x.md", "---\nmodified: 2025-01-01\n---\nAbout x")]
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    docs = spark.createDataFrame([(*r, when) for r in rows], "file_path string, text string, modified_at timestamp")
    pub = corpus.published(corpus.with_front_matter(corpus.scan(docs)))
    assert [tuple(r) for r in corpus.tags(pub).collect()] == [("a/same-name", "x", "header")]
    rollup = {r.folder: (r.child_docs, r.n_docs_total) for r in site.folder_rollup(pub).collect()}
    assert rollup == {"": (0, 3), "a": (2, 2), "tags": (1, 1)}
    slugs, links = catalog._slugs(pub), catalog._links_of(pub)
    edges = link_graph.graph_edges(links, corpus.tags(pub), slugs)
    assert [tuple(r) for r in edges.collect()] == [("a/same-name", "tags/x", "link")]
    urls = {r.loc: r.lastmod for r in site.sitemap(site.content_index(pub, links), "notes.example.org").collect()}
    assert urls == {"https://notes.example.org/a/same-name": "2025-03-04T00:00:00.000Z",
                    "https://notes.example.org/tags/x": "2025-01-01T00:00:00.000Z"}
