"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each distinct shingle set gets minima under many hash functions. Bands of
whole minima propose which sets may be alike; of each minimum only the low
bits are kept, packed into a signature. Within a group of proposed sets the
equal bits of two signatures, corrected for chance agreement, estimate their
similarity, and pairs near or above the threshold are confirmed on the full
sets. Pairs that are already connected need no check, so a group of n copies
costs about n checks.

A group too large for one task is cut into blocks. First every block meets one
of them, which joins most of a group of copies; then only the sets outside the
group's largest class meet the others. So the data sent for a group grow with
its size, unless many of its sets are alike enough to be proposed but not to be
linked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.components import connected_components
from weblens.llm.shingles import mix, shingle_sets
from weblens.llm.tables import join_stored, row_slices, sorted_groups, store

# Low bits kept of each minimum; two unequal minima agree in them by chance once in 2**BITS.
BITS = 2
# Most hash functions that banding may use.
MAX_MINIMA = 384
# Chance that the bands miss a pair just at the threshold.
MISS = 1e-6
# Shingles that one task holds of a group, in each of two blocks.
BLOCK_SHINGLES = 2_000_000


def banding(threshold: float) -> tuple[int, int]:
    """(bands, rows in a band): the longest bands that still miss a pair at ``threshold`` with chance MISS."""
    best = (MAX_MINIMA, 1)
    for rows in range(1, 33):
        bands = math.ceil(math.log(MISS) / math.log1p(-(threshold**rows)))
        if bands * rows <= MAX_MINIMA:
            best = (bands, rows)
    return best


def _sketch(sets: Iterator[np.ndarray], bands: int, rows: int) -> Iterator[tuple]:
    """For each set: its digest, size, band keys and packed low bits."""
    rng = np.random.default_rng(11)
    factor = rng.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32)
    weights = rng.integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    band = np.arange(bands, dtype=np.uint64)
    for s in sets:
        if not len(s):
            yield None, 0, None, None
            continue
        high = (s >> np.uint64(32)).astype(np.uint32)
        minima = (factor * high[:2048] + shift).min(axis=1)
        for k in range(2048, len(high), 2048):
            np.minimum(minima, (factor * high[k : k + 2048] + shift).min(axis=1), out=minima)
        keys = mix((minima.reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64) + band)
        low = (minima ^ (minima >> np.uint32(15))).astype(np.uint8)
        planes = np.zeros((BITS, -(-len(low) // 64) * 64), np.uint8)  # one for each kept bit, in whole words
        for k in range(BITS):
            planes[k, : len(low)] = (low >> np.uint8(k)) & np.uint8(1)
        digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
        yield digest, len(s), keys.view(np.int64), np.packbits(planes).tobytes()


def sketches(docs: DataFrame, id_column: str, text_column: str, words: int, threshold: float) -> DataFrame:
    """(id, digest, n_shingles, bands, signature) of every row; all but id and n_shingles are null without words."""
    bands, rows = banding(threshold)

    def run(batches):
        for batch in batches:
            for part in row_slices(batch, "text"):
                digest, size, keys, signature = zip(*_sketch(shingle_sets(part.column("text"), words), bands, rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(digest, pa.binary()), pa.array(size, pa.int64()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
                    ["id", "digest", "n_shingles", "bands", "signature"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, "id long, digest binary, n_shingles long, bands array<long>, signature binary")


def matching_links(signatures: np.ndarray, minima: int, sets: list[np.ndarray], left: np.ndarray,
                   right: np.ndarray, threshold: float, classes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links of at least ``threshold`` that connect whatever such links connect.

    ``signatures`` pack the low bits of ``minima`` minima. Rows flagged ``left`` are compared with those flagged ``right``. The
    signatures rule pairs out when the estimate lies five standard errors
    below the threshold; the rest are counted on the full sets, except pairs
    that earlier links connect already; ``classes`` tells what is connected
    at the start.
    """
    chance = 0.5**BITS
    agree = chance + (1 - chance) * threshold
    least = minima * agree - 5 * math.sqrt(minima * agree * (1 - agree))
    plane = signatures.shape[1] // BITS
    group = np.arange(len(sets)) if classes is None else classes.copy()
    sizes = np.array([len(s) for s in sets])
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    held = np.zeros(len(vocabulary), np.int64)
    links = []
    for x in range(1, len(sets)):
        others = np.flatnonzero((group[:x] != group[x]) & ((left[:x] & right[x]) | (right[:x] & left[x])))
        if not len(others):
            continue
        differ = signatures[others] ^ signatures[x]
        unequal = differ[:, :plane]
        for k in range(1, BITS):
            unequal = unequal | differ[:, k * plane : (k + 1) * plane]
        equal = minima - np.bitwise_count(unequal).sum(axis=1, dtype=np.int64)
        near = equal >= least
        others = others[near][np.argsort(-equal[near], kind="stable")]
        held[flat[starts[x] : ends[x]]] = 1
        chunk = 1
        while len(others):
            some, others = others[:chunk], others[chunk:]
            cells = np.concatenate([flat[starts[o] : ends[o]] for o in some])
            shared = np.add.reduceat(held[cells], np.cumsum(sizes[some]) - sizes[some])
            joined = some[100 * shared >= round(100 * threshold) * (sizes[some] + sizes[x] - shared)]
            for o in joined.tolist():
                if group[o] != group[x]:
                    links.append((o, x))
                    group[group == group[o]] = group[x]
            others = others[group[others] != group[x]]
            chunk *= 8
        held[flat[starts[x] : ends[x]]] = 0
    return links


def _blocks(shingles: Column) -> Column:
    """Number of blocks that sets with so many shingles in all are cut into."""
    return F.ceil(shingles / BLOCK_SHINGLES).cast("int")


def unsettled(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Members of groups whose blocks have not all met, with the meetings still to be held.

    ``linked`` (node, component) tells what is connected so far. Sets of a
    group's largest class are connected already, so they meet only the sets
    outside it, which also meet one another. Groups of one class are done.
    """
    many = members.where("n_blocks > 1").drop("class", "n_blocks", "block", "meets").join(
        linked.select(F.col("node").alias("id"), F.col("component").alias("class")), "id", "left").withColumn(
        "class", F.coalesce("class", "id"))
    largest = many.groupBy("cluster", "class").agg(F.sum("n_shingles").alias("n")).groupBy("cluster").agg(
        F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("n")).where("n > main.n").select(
        "cluster", F.col("main.class").alias("main"), _blocks(F.col("n") - F.col("main.n")).alias("n_open"),
        _blocks(F.col("main.n")).alias("n_main"))
    is_open = F.col("class") != F.col("main")
    spread = F.xxhash64("id")
    return many.join(largest, "cluster").select(
        "cluster", "id", "class", "signature",
        F.when(is_open, F.pmod(spread, F.col("n_open"))).otherwise(
            F.col("n_open") + F.pmod(spread, F.col("n_main"))).cast("int").alias("block"),
        F.sequence(F.lit(0), F.when(is_open, F.col("n_open") + F.col("n_main")).otherwise(F.col("n_open")) - 1).alias("meets"))


def confirmed_links(texts: DataFrame, members: DataFrame, words: int, minima: int, threshold: float) -> DataFrame:
    """Links (a, b) between ``members`` whose blocks meet, enough to connect whatever such links connect.

    ``members`` is a stored table: cluster, id, class (what is connected
    already), signature, block, and the blocks that this one meets. ``texts``
    holds the text of each id.
    """
    columns = ["cluster", "id", "class", "signature", "block", "meets"]
    texts = join_stored(texts, members.select(columns), "id", "inner", F.lit(170) + 4 * F.size("meets"))

    def full_sets(batches):
        for batch in batches:
            for part in row_slices(batch, "text"):
                packed = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(c) for c in columns] + [packed], [*columns, "shingles"])

    def confirm(batches):
        for group in sorted_groups(batches, ["cluster", "i", "j"]):
            if len(group) < 2:
                continue
            ids, classes, block = (group.column(c).to_numpy() for c in ("id", "class", "block"))
            signatures = np.stack([np.frombuffer(s, np.uint64) for s in group.column("signature").to_pylist()])
            full = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            links = matching_links(signatures, minima, full, block == group.column("i")[0].as_py(),
                                   block == group.column("j")[0].as_py(), threshold, classes)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    blocks = texts.mapInArrow(full_sets, "cluster long, id long, class long, signature binary, block int, "
                                         "meets array<int>, shingles binary")
    pairs = blocks.withColumn("other", F.explode("meets")).select(
        "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "id", "class", "block", "signature", "shingles")
    return pairs.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(
        confirm, "a long, b long")


def near_duplicate_components(docs: DataFrame, words: int = 5, threshold: float = 0.8,
                              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id_column, n_shingles, component_id, kept.

    Documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``threshold`` (a whole number of
    hundredths); component_id is the smallest id reachable over links, and
    kept marks the row whose id that is. Null, empty and blank texts have
    no shingles and are linked with nothing. Rows that repeat an id stay
    rows and share its component. Rows with a null id are linked with
    nothing and kept. An empty table gives an empty result.
    """
    bands, rows = banding(threshold)
    found = store(sketches(docs, id_column, text_column, words, threshold), "sketches")
    sets = store(found.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")), "distinct_sets")

    # Sets that share a band key belong to one group of proposals.
    banded = sets.select("rep", F.explode("bands").alias("band"))
    anchors = banded.groupBy("band").agg(F.min("rep").alias("anchor"), F.count("*").alias("n")).where("n > 1")
    proposed = banded.join(anchors, "band").select(F.col("anchor").alias("a"), F.col("rep").alias("b"))
    groups = connected_components(proposed).withColumnsRenamed({"node": "rep", "component": "cluster"})

    # Large groups are cut into blocks. Every block meets block 0, and block 0 meets itself.
    grouped = groups.join(sets.select("rep", "n_shingles", "signature"), "rep")
    sizes = grouped.groupBy("cluster").agg(_blocks(F.sum("n_shingles")).alias("n_blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("n_blocks")).cast("int")
    members = store(grouped.join(sizes, "cluster").select(
        "cluster", F.col("rep").alias("id"), F.col("rep").alias("class"), "n_shingles", "signature", "n_blocks",
        block.alias("block"), F.when(block == 0, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
            F.array(F.lit(0))).alias("meets")), "groups")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    links = store(confirmed_links(texts, members, words, bands * rows, threshold), "links")
    linked = connected_components(links)
    rest = store(unsettled(members, linked), "unsettled")
    if not rest.isEmpty():
        linked = connected_components(links.union(confirmed_links(texts, rest, words, bands * rows, threshold)))
    linked = linked.withColumnRenamed("node", "rep")

    classes = sets.join(linked, "rep", "left").select("digest", F.coalesce("component", "rep").alias("component"))
    out = found.select("id", "digest", "n_shingles").join(classes, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat this id one stays. Documents without words and rows
    without an id stay.
    """
    found = near_duplicate_components(docs, words, threshold, id_column, text_column)
    ids = found.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    marked = store(ids.where("not kept or n > 1"), "dropped_or_repeated")
    single = join_stored(docs, marked.select(id_column), id_column, "left_anti", F.lit(16))
    repeated = join_stored(docs, marked.where("kept").select(id_column), id_column, "left_semi", F.lit(16))
    one = repeated.groupBy(F.col(id_column).alias("id")).agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(text_column)).alias("doc")).select("doc.*")
    return single.select(*docs.columns).union(one)
