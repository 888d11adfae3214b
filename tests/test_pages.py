"""Folder pages, the list of emitted pages and local graphs, against plain loops over the same notes."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from weblens import catalog
from weblens.functions.slugs import simplify_slug
from weblens.operators import corpus


def published(spark, rows):
    """rows: (file_path, slug, title, day of November or None) as published documents."""
    docs = [(p, s, t, d and dt.datetime(2025, 11, d, tzinfo=dt.timezone.utc), None, None) for p, s, t, d in rows]
    return spark.createDataFrame(
        docs, "file_path string, slug string, title string, modified_at timestamp, modified_raw string, created_raw string")


def test_emitted_pages_match_a_loop(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    pub = catalog._pub(spark, d)
    made = defaultdict(lambda: defaultdict(int))
    made["tags/index"]["tag"] = 1
    for slug in [r.slug for r in pub.select("slug").collect()]:
        if not slug.endswith("/index") and not slug.startswith("tags/"):
            made[slug]["note"] += 1
        parts = slug.split("/")
        for n in range(1, len(parts)):
            folder = "/".join(parts[:n])
            if folder != "tags":
                made[folder + "/index"]["folder"] += slug == folder + "/index"
    for tag in {r.tag for r in corpus.tags(pub).collect()}:
        parts = tag.split("/")
        for n in range(1, len(parts) + 1):
            made["tags/" + "/".join(parts[:n])]["tag"] = 1
    for r in catalog.alias_redirects(spark, d).collect():
        made[r.alias_slug.strip("/")]["redirect"] += 1
    want = {p: (sorted(k), sum(max(1, n) for n in k.values())) for p, k in made.items()}
    got = catalog.site_pages(spark, d).collect()
    assert {r.page: (r.kinds, r.producers) for r in got} == want and len(got) == len(want)
    assert all(r.collision == (r.producers > 1) for r in got)


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_local_graphs_match_a_loop(spark, data_dir, depth):
    d = os.path.join(data_dir, "sf0.001")
    edges = [tuple(r) for r in catalog.graph_edges(spark, d).collect()]
    ways = defaultdict(set)
    for src, dst, _ in edges:
        ways[src].add(dst)
        ways[dst].add(src)
    want = []
    for page in {r.s for r in catalog._pub(spark, d).select(simplify_slug("slug").alias("s")).collect()}:
        near = {page}
        for _ in range(depth):
            near |= {b for a in near for b in ways[a]}
        want += [(page, *e) for e in edges if e[0] in near and e[1] in near]
    assert sorted(map(tuple, catalog.local_graphs(spark, d, depth).collect())) == sorted(want)
