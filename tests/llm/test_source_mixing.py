from collections import Counter

from pytest import approx

from weblens.llm.source_mixing import mix_sources


def docs(spark):
    rows = [(k, "big", "x" * 400) for k in range(3000)] + [(k, "small", "x" * 400) for k in range(3000, 3600)]
    rows += [(k, None, None) for k in range(4000, 4040)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_repetition_limit_uses_every_document(spark):
    mixed = mix_sources(docs(spark).where("source is not null"), max_repeats=2.0)
    counts = Counter((r.source, r.doc_id) for r in mixed.collect())
    assert len(counts) == 3600 and {n for (s, _), n in counts.items() if s == "big"} == {1}
    assert sum(n for (s, _), n in counts.items() if s == "small") == approx(1200, rel=0.01)


def test_entropy_and_budget(spark):
    mixed = mix_sources(docs(spark).where("source is not null"), entropy=1.0, budget_tokens=100_000)
    rows = mixed.collect()
    counts = Counter(r.source for r in rows)
    assert counts["big"] == approx(500, abs=5) and counts["small"] == approx(500, abs=5)
    assert all(0 <= r.mix_order <= 1 for r in rows)


def test_plain_mix_is_the_table_and_runs_agree(spark):
    table = docs(spark)
    assert mix_sources(table).drop("mix_copy", "mix_order").exceptAll(table).count() == 0
    assert mix_sources(table).count() == table.count()
    one, two = (sorted(map(str, mix_sources(table, max_repeats=3.0).collect())) for _ in range(2))
    assert one == two


def test_empty_table_and_clashing_columns(spark):
    empty = mix_sources(docs(spark).limit(0).selectExpr("*", "'a' mix_copy"), max_repeats=2.0)
    assert empty.columns == ["doc_id", "source", "text", "mix_copy", "mix_order"] and empty.count() == 0
