"""How far the word use of each source differs from that of its language's other sources.

Terms are counted per (language, source) group and smoothed into integer
rates a billion. The divergence of a group from a peer is the chi-square-like
sum of (p - q)^2 / q over all terms of the language, in exact integers.

The sum runs row by row over the sparse table of counts, by Gustavson's
scheme for sparse products: the counts are indexed by term, and each group
scatters its terms through this index into one dense accumulator with a
place for every peer. Pairs of postings are never emitted. Terms that a
group, its peer or both lack are added apart, from how many terms have each count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.tables import join_stored, store

SCALE = 1_000_000_000
# A term must occur in so many documents of its language.
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Different terms that a task counts before it passes them on, and postings of an index that a task scatters at once.
TERMS_HELD = 200_000
POSTINGS_HELD = 1 << 18

# Letters A-Z in lower case, a-z and all bytes of characters beyond ASCII; anything else ends a term.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents) for every term of each group, partly summed: a term may have several rows."""
    rows = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in found.items():
                own = documents[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                     pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                     pa.array([own[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "documents"])
            found.clear()
            documents.clear()

        for batch in batches:
            new = 0
            for lang, source, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")]):
                terms = text.translate(_TERM_BYTES).split()
                found[lang, source].update(terms)
                terms = set(terms)
                documents[lang, source].update(terms)
                new += len(terms)
                if new > TERMS_HELD // 4:
                    new = 0
                    if sum(map(len, found.values())) > TERMS_HELD:
                        yield from counted()
        yield from counted()

    return rows.mapInArrow(run, "lang string, source string, term string, n long, documents long")


def _whole(a: Column, b: Column) -> Column:
    """``a`` divided by ``b`` without the rest, in long integers."""
    return F.call_function("div", a, b)


def rate(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), three digits at a time so that nothing overflows."""
    left, below = count + 1, total + terms
    found = F.lit(0).cast("long")
    for _ in range(3):
        found = found * 1000 + _whole(left * 1000, below)
        left = (left * 1000) % below
    return found + 1


def _apart(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q)."""
    return _whole((p - q) * (p - q), q)


def kept_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, lang_n) for all terms in at least MIN_DOCUMENTS documents of their language."""
    # Tasks have summed up their rows already, so one shuffle by term serves the sums and the filter.
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    return counts.withColumns({"lang_n": F.sum("n").over(term), "documents": F.sum("documents").over(term)}).where(
        F.col("documents") >= MIN_DOCUMENTS).drop("documents")


def _groups(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every (lang, source) with the terms of its language (V), the total counts, its own terms and its rate for none (zero)."""
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own_terms"))
    found = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    found = found.na.fill(0, ["terms", "lang_total", "total", "own_terms"])
    some = F.col("terms") > 0
    return found.withColumn("zero", F.when(some, rate(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(1))


def scatter_rows(index: DataFrame) -> DataFrame:
    """(lang, source, item, value): what the terms that two sources share change in their divergence, summed in parts.

    ``index`` has a row for each (lang, term) with its postings: source, rate
    p, and the source's rate for terms it lacks, zero. For each source in a
    piece of the index, the postings of its terms add into an accumulator
    with one place for every source of the piece.
    """
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def rows_of(lang: str, lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(lists.value_lengths().to_numpy())
        starts = np.concatenate([[0], ends[:-1]])
        flat = lists.flatten()
        names = flat.field("source").dictionary_encode()
        peer, p, zero = names.indices.to_numpy(), flat.field("p").to_numpy(), flat.field("zero").to_numpy()
        term = np.repeat(np.arange(len(ends)), ends - starts)
        by_source = np.argsort(peer, kind="stable")
        cuts = np.searchsorted(peer[by_source], np.arange(len(names.dictionary) + 1))
        for k in range(len(names.dictionary)):
            own = by_source[cuts[k] : cuts[k + 1]]
            sizes = (ends - starts)[term[own]]
            other = np.arange(sizes.sum()) + np.repeat(starts[term[own]] - np.cumsum(sizes) + sizes, sizes)
            mine, none = np.repeat(p[own], sizes), zero[own[0]]
            change = apart(mine, p[other]) - apart(none, p[other]) - apart(mine, zero[other]) + apart(none, zero[other])
            total = np.zeros(len(names.dictionary), np.int64)
            np.add.at(total, peer[other], change)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(at)), pa.repeat(names.dictionary[k].as_py(), len(at)),
                 names.dictionary.take(pa.array(at)), pa.array(total[at])], ["lang", "source", "item", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                lists = batch.filter(pc.equal(batch.column("lang"), lang)).column("postings")
                ends = np.cumsum(lists.value_lengths().to_numpy())
                start = 0
                while start < len(ends):  # pieces of whole terms
                    before = ends[start - 1] if start else 0
                    stop = max(start + 1, int(np.searchsorted(ends, before + POSTINGS_HELD, "right")))
                    yield from rows_of(lang.as_py(), lists.slice(start, stop - start))
                    start = stop

    return index.mapInArrow(run, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame) -> DataFrame:
    """How each source's word use differs from its language's other sources and from the language as a whole.

    ``docs`` has columns text, lang and source; other columns are ignored and
    null counts as ''. Every (lang, source) that occurs is a group. Returns
    (lang, source, part, item, value, rank): for part 'pair' every other
    source of the language with the divergence from it; for part 'term' the
    TOP_TERMS terms that the group uses more than its language does. Ranks go
    by value, then by item. A source that is alone in its language has no
    pairs. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = store(kept_terms(docs), "term_counts")
    groups = store(_groups(docs, kept), "term_groups")
    group = ["lang", "source"]
    group_bytes = F.octet_length("lang") + F.octet_length("source") + 48
    rated = join_stored(kept, groups, group, "inner", group_bytes).select(
        *group, "term", "zero", rate(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        rate(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    best = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    terms = rated.where("p > q").select(*group, F.lit("term").alias("part"), F.col("term").alias("item"),
                                        _apart(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_TERMS)

    shared = scatter_rows(rated.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "p", "zero")).alias("postings")).select("lang", "postings"))
    # All terms with their rates in one source, as if the other source had none of them: counted by rate.
    lacking = groups.select(*group, "zero", F.col("zero").alias("p"), (F.col("terms") - F.col("own_terms")).alias("k"))
    rates = rated.groupBy(*group, "zero", "p").agg(F.count(F.lit(1)).alias("k")).unionByName(lacking)
    peers = groups.select("lang", F.col("source").alias("peer"), F.col("zero").alias("peer_zero"))
    met = join_stored(rates, peers, "lang", "inner", F.octet_length("lang") + F.octet_length("peer") + 16).where("source <> peer")
    p, zero, other = F.col("p"), F.col("zero"), F.col("peer_zero")
    alone = met.groupBy(*group, "peer").agg(
        F.sum(F.col("k") * _apart(other, p)).alias("from_peer"),
        F.sum(F.col("k") * (_apart(p, other) - _apart(zero, other))).alias("to_peer"))
    alone = alone.select("lang", F.explode(F.array(
        F.struct(F.col("peer").alias("source"), F.col("source").alias("item"), F.col("from_peer").alias("value")),
        F.struct("source", F.col("peer").alias("item"), F.col("to_peer").alias("value")))).alias("e")).select("lang", "e.*")
    pairs = shared.where("source <> item").unionByName(alone).groupBy(*group, "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select(*group, F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return pairs.unionByName(terms)
