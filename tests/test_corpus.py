"""Notes corpus: slugs, headers, links and graph on a small made-up corpus."""

import datetime as dt

from pyspark.sql import functions as F

from weblens.functions.slugs import simplify_slug, slugify_file_path
from weblens.operators import corpus, links, site

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_slug_rules(spark):
    cases = [("content/_index.md", "content/index"), ("note with spaces.md", "note-with-spaces"),
             ("cool/what about r&d?.md", "cool/what-about-r-and-d"), ("test.mp4", "test.mp4"),
             ("a/100% b#c.md", "a/100-percent-bc")]
    df = spark.createDataFrame(cases, "p string, want string")
    got = df.select(slugify_file_path(F.col("p")).alias("s"), "want").collect()
    assert [r.s for r in got] == [r.want for r in got]
    simple = spark.createDataFrame([("index",), ("abc/index",), ("abc/def",)], "s string")
    assert [r[0] for r in simple.select(simplify_slug(F.col("s"))).collect()] == ["/", "abc", "abc/def"]


def _docs(spark, items):
    return spark.createDataFrame([(p, t, T0) for p, t in items], "file_path string, text string, modified_at timestamp")


CORPUS = [
    ("content/a/b/c.md", "---\ntitle: C\ntags: [x/y, 'Z z']\naliases: old c\n---\n"
                         "[[d]] [[h#Part Two|see]] [[index]] [e](../../e/f.md) ![[pic.png]] `[[code]]`\n"
                         "```\n[[fenced]]\n```\n#inline/tag and #123 %%[[hidden]]%%"),
    ("content/a/b/d.md", "+++\ntitle = \"D\"\ndraft = false\n+++\nbody [[c]]"),
    ("content/a/b/index.md", "no header [[nowhere]]"),
    ("content/e/f.md", "---\ntitle: F\ndraft: \"true\"\n---\n"),
    ("content/e/g/h.md", "---\ntitle: H\ndate: 2024-03-01\n---\n# One\n## Two\n## Two\n[[c]]"),
    ("content/index.md", "---\ntitle: Home\npublish: true\n---\n[[a/b/c]]"),
    ("content/private/secret.md", "hidden"),
]


def test_front_matter_and_publishing(spark):
    scanned = corpus.scan(_docs(spark, CORPUS))
    assert scanned.count() == 6
    fm = {r.slug: r for r in corpus.with_front_matter(scanned).collect()}
    assert fm["a/b/c"].tags == ["x/y", "Z-z"] and fm["a/b/c"].aliases == ["old c"]
    assert fm["a/b/d"].draft is False and fm["e/f"].draft is True
    assert fm["a/b/index"].title == "index"
    pub = {r.slug for r in corpus.published(corpus.with_front_matter(scanned)).collect()}
    assert pub == {"a/b/c", "a/b/d", "a/b/index", "e/g/h", "index"}
    only = {r.slug for r in corpus.published(corpus.with_front_matter(scanned), explicit_publish=True).collect()}
    assert only == {"index"}


def test_link_strategies(spark):
    items = [("content/a/b/c.md", "[[d]] [[e/f]] [[h]]"), ("content/a/b/d.md", "x"), ("content/e/f.md", "x"),
             ("content/e/g/h.md", "x")]
    scanned = corpus.scan(_docs(spark, items))
    pub = corpus.published(corpus.with_front_matter(scanned))
    urls = {s: {r.target: r.url for r in links.resolve(pub, s).collect()} for s in links.STRATEGIES}
    assert urls["shortest"] == {"d": "../../a/b/d", "e/f": "../../e/f", "h": "../../e/g/h"}
    assert urls["absolute"] == {"d": "../../d", "e/f": "../../e/f", "h": "../../h"}
    assert urls["relative"]["d"] == "./d"


def test_text_rules_match_sql(spark, data_dir):
    import os

    from tests.oracle import compare
    from weblens import catalog
    from weblens.operators import corpus_sql

    for tables in ("sf0.001", "odd"):
        d = os.path.join(data_dir, tables)
        for job in ("corpus_scan", "doc_slugs", "reading_time"):
            problems = compare(getattr(catalog, job)(spark, d), getattr(corpus_sql, job.upper() + "_SQL"), d)
            assert not problems, (tables, job, problems)


def test_breadcrumbs(spark):
    scanned = corpus.scan(_docs(spark, CORPUS))
    pub = corpus.published(corpus.with_front_matter(scanned))
    crumbs = {r.slug: r.crumbs for r in site.breadcrumbs(pub).collect()}
    assert crumbs["a/b/c"] == ["", "a", "a/b"]
    assert crumbs["a/b/index"] == ["", "a"]
    assert crumbs["index"] == []
