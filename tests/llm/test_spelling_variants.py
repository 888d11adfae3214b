import os
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weblens.llm import spelling_variants
from weblens.llm.spelling_variants import count_words, group_variants


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(counts):
    """Every word compared with every other."""
    near = {w: [v for v in counts if one_letter_apart(v, w)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def grouped(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(r) for r in group_variants(words).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.dictionaries(st.text("aabé", min_size=1, max_size=5), st.sampled_from([1, 2, 10, 20, 300, 5000]), min_size=1, max_size=80))
def test_equals_comparing_all_words(spark, counts):
    assert grouped(spark, counts) == plain_groups(counts)


def test_chains_of_forms_end_at_one_root(spark):
    counts = {"a" * k + "b" * (12 - k): 10 ** (11 - k) for k in range(12)}
    assert grouped(spark, counts) == plain_groups(counts)
    assert {row[2] for row in grouped(spark, counts)} == {"b" * 12}


def test_words_of_documents(spark, data_dir, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""))
    plain = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    for held in (spelling_variants.WORDS_HELD, 10):
        monkeypatch.setattr(spelling_variants, "WORDS_HELD", held)
        assert {r.word: r.n for r in count_words(docs).collect()} == plain


def test_odd_rows(spark):
    texts = [None, "", "Größere größere GRÖßERE grÖßere", "ordinary日ordinary ŏrdinary", "xyzzyxyzzy " * 50_000, "twice twice"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"größere": 2, "ordinary": 2, "grÖßere": 2, "xyzzyxyzzy": 50_000}
    assert group_variants(count_words(docs.limit(0))).count() == 0
    words = spark.createDataFrame([(None, 3, 1), ("alone", 2, 1)], "word string, n long, form int")
    assert [tuple(r) for r in group_variants(words).collect()] == [("alone", None, "alone", 2, 0, None)]
