"""Toxicity of texts from averaged subword embeddings and a linear softmax.

A text is the bag of its subwords: all runs of three to five characters inside
its words, with a mark at both ends of a word. Each subword hashes to a row of an
embedding table, the rows of a text are averaged, and a softmax over the
average gives the probability that the text is toxic. Table and softmax are
trained jointly. A misspelt insult shares most subwords with the insult, so
it is found without having been seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.tables import map_batches, row_slices

SUBWORDS = (3, 4, 5)
ROWS = 1 << 18
WIDTH = 4
# Fewest training texts a subword must occur in; a small sample asks for fewer.
MIN_TEXTS = 20
# Labelled texts of each class, at most, that training uses, and the longest text, in characters, among them.
TEXTS_PER_CLASS = 4000
TRAINING_CHARS = 6000
# Characters whose subwords are in memory at once.
BLOCK = 1 << 18

SPACE = 32
# ASCII letters and all other characters beyond ASCII stay, anything else separates words.
_ASCII = np.array([c if chr(c).isalpha() else SPACE for c in range(128)], np.uint32)


@dataclass
class SubwordClassifier:
    """The embedding table, the softmax weights of the two classes, and their bias."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        # The softmax is linear in the average, so each row can be reduced to its share of the log odds.
        self._odds = (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)
        self._start = float(self.bias[1] - self.bias[0])

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Probability of each lower-cased text to be toxic; one without words has that of the bias alone."""
        data, ends = _joined(texts)
        odds, found = np.zeros(len(texts)), np.zeros(len(texts))
        for start in range(0, len(data), BLOCK):
            rows, places = subword_rows(data[start : start + BLOCK + max(SUBWORDS) - 1], BLOCK)
            owner = np.searchsorted(ends, places + start, "right")
            odds += np.bincount(owner, self._odds[rows], len(texts))
            found += np.bincount(owner, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self._start + odds / np.maximum(found, 1), -500, 500)))


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, a space around each, and the position after each text."""
    data = np.frombuffer("".join([f" {t} " for t in texts]).encode("utf-32-le"), np.uint32)
    return np.where(data < 128, _ASCII[np.minimum(data, 127)], data), np.cumsum([len(t) + 2 for t in texts])


def subword_rows(data: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all subwords that begin in the first ``starts`` places of ``data``, and where they begin."""
    letter = data != SPACE
    code = data
    inner = np.ones(len(data), bool)
    rows, places = [], []
    for n in range(2, max(SUBWORDS) + 1):
        code = code[:-1] * np.uint32(0x01000193) + data[n - 1 :]
        if n > 2:  # only the first and the last byte may be a space
            inner = inner[: len(code)] & letter[n - 2 : n - 2 + len(code)]
        if n in SUBWORDS and len(code):
            at = np.flatnonzero(inner[: min(starts, len(code))])
            mixed = code[at] ^ (code[at] >> np.uint32(15))
            rows.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - ROWS.bit_length() + 1))
            places.append(at)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *rows]).astype(np.int64), np.concatenate([empty, *places])


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.05) -> SubwordClassifier:
    """Train on lower-cased texts with Adam; both classes weigh the same."""
    bags = []
    for text in texts:
        data, _ = _joined([text])
        bags.append(np.unique(subword_rows(data, len(data))[0], return_counts=True))
    # Subwords of very few texts tell these texts apart, not the classes; they keep a zero vector.
    texts_with = np.bincount(np.concatenate([rows for rows, _ in bags]), minlength=ROWS)
    common = np.flatnonzero(texts_with >= min(MIN_TEXTS, 1 + len(texts) // 100))
    place = np.full(ROWS, -1)
    place[common] = np.arange(len(common))
    for k, (rows, counts) in enumerate(bags):
        known = place[rows] >= 0
        bags[k] = place[rows[known]].astype(np.int32), (counts[known] / max(1, counts.sum())).astype(np.float32)
    rng = np.random.default_rng(5)
    embeddings = rng.normal(0, 0.01, (len(common), WIDTH)).astype(np.float32)
    weights = rng.normal(0, 0.5, (WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    parameters = [embeddings, weights, bias]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    share = len(toxic) / (2 * np.maximum(np.bincount(toxic, minlength=2), 1))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(texts), batch):
            own = order[start : start + batch]
            sizes = np.array([len(bags[k][0]) for k in own])
            rows = np.concatenate([bags[k][0] for k in own])
            part = np.concatenate([bags[k][1] for k in own])
            text = np.repeat(np.arange(len(own)), sizes)
            hidden = np.stack([np.bincount(text, part * embeddings[rows, j], len(own)) for j in range(WIDTH)], axis=1)
            scores = hidden @ weights + bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(own)), toxic[own]] -= 1
            error *= share[toxic[own]][:, None] / len(own)
            back = error @ weights.T
            slope = np.stack([np.bincount(rows, part * back[text, j], len(common)) for j in range(WIDTH)], axis=1)
            step += 1
            for p, m, v, g in zip(parameters, first, second, [slope, hidden.T @ error, error.sum(axis=0)]):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    table = np.zeros((ROWS, WIDTH), np.float32)
    table[common] = embeddings
    return SubwordClassifier(table, weights, bias)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> SubwordClassifier | None:
    """A classifier for the texts that ``labels`` marks with 0 or 1, or None if it marks no text of one of them.

    Learns from at most TEXTS_PER_CLASS different texts of each class with up
    to TRAINING_CHARS characters, picked by a hash of the text. Only these
    reach the driver. Copies count as one text, null labels and texts as none.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(
        F.length("text").between(1, TRAINING_CHARS))
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1)")
    # Texts stay where they are: only hashes meet the labels.
    picked = texts.select("id", F.xxhash64("text").alias("pick")).join(marks, "id")
    picked = picked.groupBy("toxic", "pick").agg(F.min("id").alias("id")).withColumn("part", F.pmod("pick", F.lit(64)))
    for keys in (["toxic", "part"], ["toxic"]):  # a large class is cut down in parts first
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("pick"))
        picked = picked.withColumn("place", place).where(F.col("place") <= TEXTS_PER_CLASS)
    sample = texts.join(F.broadcast(picked.select("id", "toxic", "pick")), "id").where(F.xxhash64("text") == F.col("pick"))
    sample = sample.select("toxic", F.lower("text").alias("text")).distinct().orderBy("toxic", "text").toPandas()
    if sample["toxic"].nunique() < 2:
        return None
    return fit(list(sample["text"]), sample["toxic"].to_numpy(np.int64))


def score_toxicity(docs: DataFrame, classifier: SubwordClassifier | None, text_column: str = "text") -> DataFrame:
    """``docs`` with column ``toxicity`` (0 to 1), which replaces one of this name.

    The whole text counts. A null text is scored like an empty one, repeated
    rows alike. Without a classifier every score is 0.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "toxicity"]).alias("doc"),
                       F.lower(F.coalesce(F.col(text_column), F.lit(""))).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                scores = classifier.probabilities(texts) if classifier else np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(scores)], ["doc", "toxicity"])

    kept = rows.schema["doc"].dataType.simpleString()
    return map_batches(rows, run, f"doc {kept}, toxicity double").select("doc.*", "toxicity")
