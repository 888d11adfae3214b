"""Mixing sources to target weights by temperature.

A source with token share p gets the weight p**a, normalised. The exponent a
is bisected until the mix reaches a target entropy or its most repeated
source a repetition limit. The weights are then met by whole blocks of
documents: every full pass takes all blocks of a source in a new order, the
last pass as many as its budget has room for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.tables import join_stored, store

# Blocks into which the documents of each source are dealt.
BLOCKS = 1024
# Halvings of the exponent's range.
HALVINGS = 20


@dataclass
class Shares:
    """Token shares of all sources, summed up on the cluster for any exponent."""

    totals: DataFrame
    tokens: float
    smallest: float
    largest: float
    sources: int

    @classmethod
    def of(cls, totals: DataFrame) -> Shares | None:
        tokens, low, high, n = totals.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens"), F.count("*")).first()
        return cls(totals, float(tokens), low / tokens, high / tokens, n) if n else None

    def entropy_and_norm(self, exponent: float) -> tuple[float, float]:
        """Entropy of the weights at ``exponent``, and the sum by which they are normalised."""
        share = F.col("tokens") / self.tokens
        norm, logs = self.totals.agg(F.sum(share**exponent), F.sum(share**exponent * F.log(share))).first()
        return math.log(norm) - exponent * logs / norm, norm

    def budget(self, exponent: float, norm: float, budget_tokens: float | None) -> float:
        """The tokens to take: as given, or just enough to use every source in full."""
        return budget_tokens or self.tokens * norm * self.largest ** (1 - exponent)


def fit_exponent(shares: Shares, entropy: float | None, max_repeats: float | None, budget_tokens: float | None) -> float:
    """The highest exponent that reaches ``entropy``, or else the lowest that keeps to ``max_repeats``.

    With both given, the limit goes first. Entropy is a share (0 to 1) of
    that of equal weights. 1 leaves the sources as they are.
    """
    def bisect(fits_low) -> float:
        low, high = 0.0, 1.0
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            low, high = (middle, high) if fits_low(middle) else (low, middle)
        return (low + high) / 2

    def even(exponent: float) -> bool:
        return shares.entropy_and_norm(exponent)[0] >= entropy * math.log(shares.sources)

    def repeats_too_often(exponent: float) -> bool:
        norm = shares.entropy_and_norm(exponent)[1]
        budget = shares.budget(exponent, norm, budget_tokens)
        return shares.smallest ** (exponent - 1) / norm * budget / shares.tokens > max_repeats

    target = bisect(even) if entropy is not None else 0.0 if max_repeats is not None else 1.0
    return max(target, bisect(repeats_too_often)) if max_repeats is not None else target


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None,
                budget_tokens: float | None = None, seed: int = 0, source_column: str = "source",
                text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` mixed to tempered weights, with columns mix_copy and mix_order, which replace any of these names.

    A document appears once for each pass that takes it: mix_copy counts
    from 0, and mix_order (0 to 1) is its block's place in the mix, in which
    all sources run side by side from start to end. Without
    ``budget_tokens`` the budget is the least that uses every document.
    A source gets its share to within half a block. Tokens are estimated as
    a quarter of the text's UTF-8 bytes, and one at least, so null and empty
    texts are mixed too. A null source is a source of its own. Rows that
    repeat an id keep together. An empty table stays empty.
    """
    others = [c for c in docs.columns if c not in ("mix_copy", "mix_order")]
    source = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    tokens = F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text_column, F.lit(""))) / 4)).cast("long")
    keyed = docs.select(F.struct(*others).alias("doc"), source.alias("source"), tokens.alias("tokens"),
                        F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(BLOCKS)).cast("int").alias("block"))
    blocks = store(keyed.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "source_blocks")
    totals = store(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source_tokens")
    shares = Shares.of(totals)
    if shares is None:
        return docs.select(*others, F.lit(0).alias("mix_copy"), F.lit(0.0).alias("mix_order"))
    exponent = fit_exponent(shares, entropy, max_repeats, budget_tokens)
    norm = shares.entropy_and_norm(exponent)[1]
    budget = shares.budget(exponent, norm, budget_tokens)
    passes = (F.col("tokens") / shares.tokens) ** (exponent - 1) * (budget / norm / shares.tokens)
    taken = store(permuted_blocks(blocks, totals.select("source", F.col("tokens").alias("total"), passes.alias("passes")),
                                  seed), "taken_blocks")
    mixed = join_stored(keyed, taken, ["source", "block"], "inner", F.length("source") + 60)
    return mixed.select("doc.*", "mix_copy", "mix_order")


def permuted_blocks(blocks: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """(source, block, mix_copy, mix_order): the blocks that each pass over a source takes, in the pass's own order.

    ``plan`` tells how many ``passes`` a source makes and its ``total``
    tokens. A last, partial pass takes blocks while more than half of the
    next one fits.
    """
    passes = blocks.join(plan, "source").withColumn(
        "mix_copy", F.explode(F.sequence(F.lit(0), F.floor("passes").cast("int"))))
    order = Window.partitionBy("source", "mix_copy").orderBy(F.xxhash64(F.lit(seed), "source", "mix_copy", "block"), "block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    placed = passes.withColumn("before", before).withColumn("place", F.row_number().over(order) - 1)
    room = (F.col("passes") - F.col("mix_copy")) * F.col("total")
    return placed.where(F.col("before") + F.col("tokens") / 2 < room).select(
        "source", "block", "mix_copy", ((F.col("mix_copy") + F.col("place") / BLOCKS) / F.greatest(
            "passes", F.col("mix_copy") + 1)).alias("mix_order"))
