"""Spellings that differ by one letter, and the common form behind each rare one.

Permuterm rotations find them. A word with an end mark is rotated so that each
of its letters comes last once: 'color|' gives 'or|col', 'r|colo' and so on.
Among the sorted rotations, the words that fit one gap form a range with a
common prefix: 'r|col' starts the rotations of 'color' and 'colur', which have
a letter in the gap, and is the whole of that of 'colr', which has none.

All words of a range are near each other, and there are at most as many as
there are letters. A scan of the range yields one row for each word, not one
for each pair.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.tables import store

END = "|"
# Shortest word, in letters, and fewest occurrences of one.
MIN_LETTERS = 7
MIN_COUNT = 2
# A form must be so many times as common as the spelling it stands for.
FORM_RATIO = 10
# Different words that a task counts before it passes them on.
WORDS_HELD = 200_000

# Latin-1 bytes of words: A-Z in lower case, a-z and everything from U+00C0; anything else ends a word.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """All runs of A-Z, a-z and U+00C0 to U+00FF in a text, in Latin-1 and with A-Z in lower case."""
    # Characters beyond Latin-1 become question marks, which end a word as they do.
    return text.encode("latin-1", "replace").translate(_WORD_BYTES).split()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n): words of at least MIN_LETTERS letters that occur MIN_COUNT times or more; a null text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= MIN_LETTERS]
            found = pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text or ""))
                if len(counts) > WORDS_HELD:
                    yield counted()
        yield counted()

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, near, near_n) for distinct words with their counts n.

    n_near is how many other words are one inserted, deleted or replaced
    letter away. near is the commonest of them, the first in code-point order
    if several are, and near_n its count; both are null if there is none.
    """
    def rotations(gap: int) -> DataFrame:
        """Each word cut at every place, with the letters after the place first; ``gap`` letters there are left out."""
        places = words.select("word", "n", F.explode(F.sequence(F.lit(gap), F.length("word"))).alias("at"))
        prefix = F.concat(F.expr("substring(word, at + 1)"), F.lit(END), F.expr(f"left(word, at - {gap})"))
        # Equal letters in a row leave the same word behind, so only the first of them counts as a deletion.
        again = (F.col("at") > 1) & (F.expr("substring(word, at, 1)") == F.expr("substring(word, at - 1, 1)"))
        return places.select(prefix.alias("prefix"), "word", "n", F.lit(gap == 1).alias("filled"),
                             (again if gap else F.lit(False)).alias("again"))

    scan = Window.partitionBy("prefix").orderBy(F.desc("n"), "word").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    member = F.struct((-F.col("n")).alias("minus_n"), "word")
    ranges = rotations(1).unionByName(rotations(0)).select(
        "word", "n", "filled", "again", F.count(F.lit(1)).over(scan).alias("members"),
        F.count_if(F.col("filled") & ~F.col("again")).over(scan).alias("deletions"),
        F.count_if("filled").over(scan).alias("in_gap"),
        F.first(member).over(scan).alias("first"), F.nth_value(member, 2).over(scan).alias("second"))
    unfilled = (F.col("members") > F.col("in_gap")) & ~F.col("again")
    near = ranges.where("members > 1").select(
        "word", "n", F.when(F.col("filled"), F.col("in_gap") - 1 + unfilled.cast("int")).otherwise(F.col("deletions")).alias("n_near"),
        F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first")).alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(near.schema["best"].dataType).alias("best"))
    return near.unionByName(alone).groupBy("word").agg(
        F.first("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def group_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their counts n.

    A word's form is its commonest near word, if that is at least FORM_RATIO
    times as common, else null. Its root is the last word reached from it by
    following forms. A word without a form is its own root. Null words are
    left out; an empty table gives no rows.
    """
    has_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    found = store(near_words(words.select("word", "n").where("word is not null")).select(
        "word", "n", "n_near", F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n")),
        "near_words")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is FORM_RATIO times as common as the word before, so chains are short, and every round doubles the reach.
    longest = math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), FORM_RATIO) + 1
    for _ in range(math.ceil(math.log2(longest))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
