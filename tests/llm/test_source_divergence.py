import os
import re
from collections import Counter, defaultdict

import pytest

from weblens.llm import source_divergence
from weblens.llm.source_divergence import audit_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plain_audit(rows):
    """The audit of (text, lang, source) rows, pair by pair and term by term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang = lang or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang, source or ""].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang in documents.keys() | {lang for lang, _ in counts}:
        kept = [t for t, d in documents[lang].items() if d >= 3]
        sources = {s: c for (own, s), c in counts.items() if own == lang}
        whole = sum(sources.values(), Counter())

        def rates(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (n + len(kept)) for t in kept}

        p_of, q = {s: rates(c) for s, c in sources.items()}, rates(whole)
        for s, p in p_of.items():
            pairs = [(o, sum((p[t] - r[t]) ** 2 // r[t] for t in kept)) for o, r in p_of.items() if o != s]
            terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept if sources[s][t] and p[t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 200)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                found |= {(lang, s, part, i, v, k) for k, (i, v) in enumerate(ranked, 1)}
    return found


def audited(docs):
    return {tuple(r) for r in audit_sources(docs).select(*COLUMNS).collect()}


@pytest.mark.parametrize("held", [source_divergence.POSTINGS_HELD, 7])
def test_equals_plain_loops(spark, data_dir, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "POSTINGS_HELD", held)
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    expected = plain_audit([(r.text, r.lang, r.source) for r in docs.collect()])
    assert audited(docs) == expected and len(expected) > 1000


def test_tasks_pass_on_what_they_cannot_hold(spark, data_dir, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    whole = audited(docs)
    monkeypatch.setattr(source_divergence, "TERMS_HELD", 50)
    assert audited(docs) == whole


def test_odd_rows(spark):
    rows = [(None, "en", "a"), ("", None, None), ("Red red RED é É", "en", "a"), ("red É 日本", "en", "b"), ("red É", "en", None),
            ("red É", "en", "b"), ("red É", "en", "b"), ("alone", "de", "a"), ("x " * 100_000, "en", "c"), ("\x7f[] 12", "fr", "z"), ("", "fr", "y")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, value int, term int")
    assert audited(docs) == plain_audit(rows)
    assert audit_sources(docs.limit(0)).count() == 0


def test_rates_stay_exact_beyond_long_products(spark):
    from pyspark.sql import functions as F

    cases = [(10**12, 3 * 10**12 + 7, 10**6), (0, 5, 3), (999_999_999_998, 10**12, 10**9)]
    df = spark.createDataFrame(cases, "n long, total long, terms long")
    got = [r[0] for r in df.select(source_divergence.rate(F.col("n"), F.col("total"), F.col("terms"))).collect()]
    assert got == [1 + 10**9 * (n + 1) // (t + v) for n, t, v in cases]
