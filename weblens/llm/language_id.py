"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes,
each filter's largest response in a window feeds a softmax over languages,
and a text gets the language with the highest mean probability over all its
windows. The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from weblens.llm.tables import map_batches, row_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
# Labelled texts of each language, at most, that training uses, and windows taken from each text.
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ByteConvNet:
    """Languages, one (width, 256, FILTERS) table for each width, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        # Two bytes at a time: their joint response replaces two look-ups by one.
        self._pairs = [[(f[j][:, None] + f[j + 1]).reshape(65536, -1) for j in range(0, len(f) - 1, 2)] for f in self.filters]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of consecutive windows (rows of bytes); filters look past a window's end."""
        flat = np.concatenate([windows.ravel(), np.full(max(WIDTHS), 32, np.uint8)])
        pairs = flat[:-1].astype(np.int32) << 8 | flat[1:]
        n = windows.size
        pooled = []
        for f, tables in zip(self.filters, self._pairs):
            response = tables[0].take(pairs[:n], axis=0)
            for k, table in enumerate(tables[1:], 1):
                response += table.take(pairs[2 * k : 2 * k + n], axis=0)
            if len(f) % 2:
                response += f[-1].take(flat[len(f) - 1 : len(f) - 1 + n], axis=0)
            response = response.reshape(len(windows), -1)
            while response.shape[1] > FILTERS:  # the maximum over positions, by halves
                half = response.shape[1] // 2
                response = np.maximum(response[:, :half], response[:, half:])
            pooled.append(response)
        return _softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``texts``, the last of each filled up with spaces, and how many each text has."""
    counts = np.array([-(-(len(t) + max(WIDTHS)) // WINDOW) for t in texts])
    data = b"".join([t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist())])
    return _LOWER[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW), counts


def fit(texts: list[bytes], labels: list[str], epochs: int = 8, batch: int = 128, rate: float = 0.01) -> ByteConvNet:
    """Train on the first window of each text with Adam on the cross entropy."""
    languages = sorted(set(labels))
    x = np.stack([_LOWER[np.frombuffer(t[:WINDOW].ljust(WINDOW), np.uint8)] for t in texts])
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(3)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    parameters = [*filters, weights, bias]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    columns = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            rows = order[start : start + batch]
            own = x[rows]
            pooled, places = [], []
            for f in filters:
                span = WINDOW - len(f) + 1
                response = f[0][own[:, :span]]
                for j in range(1, len(f)):
                    response += f[j][own[:, j : j + span]]
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
            pooled = np.concatenate(pooled, axis=1)
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T * (pooled > 0)
            slopes = []
            for k, f in enumerate(filters):
                slope = np.zeros_like(f)
                for j in range(len(f)):
                    byte = np.take_along_axis(own, places[k] + j, 1)
                    np.add.at(slope[j], (byte, columns), back[:, k * FILTERS : (k + 1) * FILTERS])
                slopes.append(slope)
            step += 1
            for p, m, v, g in zip(parameters, first, second, [*slopes, hidden.T @ error, error.sum(axis=0)]):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteConvNet(languages, filters, weights, bias)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> ByteConvNet | None:
    """A network for the languages of ``labelled``, or None if no row has both a text and a language.

    Learns from WINDOWS_PER_TEXT windows of at most TEXTS_PER_LANGUAGE different texts
    of each language, picked by a hash of the text. Only these windows reach
    the driver.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'").withColumn("pick", F.xxhash64("text"))
    length = F.length("text")
    pieces = [F.substring("text", (length * k / WINDOWS_PER_TEXT).cast("int") + 1, F.lit(WINDOW))
              for k in range(WINDOWS_PER_TEXT)]
    # Copies count as one text, so that they cannot take the places of others.
    picked = rows.select("lang", "pick").distinct().withColumn("part", F.pmod("pick", F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):  # a very common language is cut down in parts first
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("pick"))
        picked = picked.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    rows = rows.select("lang", "pick", F.array_distinct(F.array(*pieces)).alias("pieces")).join(
        F.broadcast(picked.select("lang", "pick")), ["lang", "pick"])
    rows = rows.groupBy("lang", "pick").agg(F.first("pieces").alias("pieces"))
    sample = rows.select("lang", F.explode("pieces").alias("piece")).orderBy("lang", "piece").toPandas()
    return fit([p.encode() for p in sample["piece"]], list(sample["lang"])) if len(sample) else None


def predict_language(docs: DataFrame, network: ByteConvNet | None, text_column: str = "text") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``lang_score`` (0 to 1), which replace any of these names.

    Every window of a text counts. Texts that are null or have no letter are
    ``und`` with a score of 0, as is every text if there is no network.
    Repeated rows are predicted alike.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text", 1 << 18):
                texts = [t or "" for t in part.column("text").to_pylist()]
                language, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                known = [k for k, t in enumerate(texts) if network and any(map(str.isalpha, t))]
                if known:
                    windows, counts = to_windows([texts[k].encode() for k in known])
                    found = np.concatenate([network.probabilities(windows[k : k + 32]) for k in range(0, len(windows), 32)])
                    mean = np.add.reduceat(found, np.cumsum(counts) - counts) / counts[:, None]
                    for k, best, p in zip(known, mean.argmax(axis=1), mean.max(axis=1)):
                        language[k], score[k] = network.languages[best], min(1.0, float(p))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(language), pa.array(score)], ["doc", "lang_pred", "lang_score"])

    kept = rows.schema["doc"].dataType.simpleString()
    return map_batches(rows, run, f"doc {kept}, lang_pred string, lang_score double").select(
        "doc.*", "lang_pred", "lang_score")
