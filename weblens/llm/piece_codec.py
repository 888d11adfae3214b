"""SentencePiece ids of whole texts through a table of distinct words.

When no piece of a model reaches across the mark that stands for a space, a
text's ids are those of its marked words one after another. Each task keeps
a table of the distinct words it has met, segments a new word once, and puts
ids and decoded words back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.tables import map_batches, row_slices

MARK = "▁"
# Words at which a task starts its table anew, to bound its memory.
TABLE_WORDS = 250_000

_MARKED = re.compile(" +[^ ]*")


class WordTable:
    """Ids and decoded text of every distinct word met, segmented by the model once."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces) or self.model.normalize("ﬁ  x ") != f"{MARK}ﬁ{MARK * 2}x{MARK}":
            raise ValueError("the model rewrites texts or has pieces that cross spaces; words can't be segmented alone")
        self.clear()

    def clear(self) -> None:
        # The empty word is a mark with nothing after it, at a text's end.
        self.numbers: dict[str, int] = {"": 0}
        self.decoded: list[str] = [""]
        self.ids = np.array([self.model.piece_to_id(MARK)], np.int32)
        self.ends = np.array([0, 1], np.int64)

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.numbers]
        if not new:
            return
        ids = self.model.encode(new, num_threads=1)
        self.numbers.update(zip(new, range(len(self.decoded), len(self.decoded) + len(new))))
        self.decoded += self.model.decode(ids, num_threads=1)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids])])

    def encode(self, texts: list[str]) -> tuple[pa.Array, list[str]]:
        """Ids of each text, and each text decoded from them."""
        if len(self.decoded) > TABLE_WORDS:
            self.clear()
        words = [split_words(t) for t in texts]
        self.learn({w for own in words for w in own})
        numbers = [[*map(self.numbers.__getitem__, own)] for own in words]
        decoded = [" ".join(map(self.decoded.__getitem__, own)) for own in numbers]
        flat = np.fromiter((n for own in numbers for n in own), np.int64, sum(map(len, numbers)))
        starts, sizes = self.ends[flat], self.ends[flat + 1] - self.ends[flat]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        cuts = ends[np.cumsum([0, *map(len, numbers)])]
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids)), decoded


def split_words(text: str) -> list[str]:
    """The words of ``text``; a word takes along the spaces before it, except the one that its mark stands for."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in _MARKED.findall(" " + text)]
    return text.split(" ")


def encode_pieces(docs: DataFrame, model_file: str | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with columns ``piece_ids`` (array<int>) and ``decoded``, which replace any of these names.

    Ids are those that the sentencepiece library gives the whole text with
    the model in ``model_file`` (default: piece_bpe_32k.model in the folder
    TOKENIZER_DIR), without begin and end ids; decoded is the text they stand
    for. Null and empty texts have no ids and decode to an empty text. Rows
    that repeat are encoded alike. The model is read once and sent along
    with the tasks.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in docs.columns if c not in ("piece_ids", "decoded")]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)
        for batch in batches:
            for part in row_slices(batch, "text"):
                ids, decoded = table.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), ids, pa.array(decoded, pa.string())], ["doc", "piece_ids", "decoded"])

    kept = rows.schema["doc"].dataType.simpleString()
    return map_batches(rows, run, f"doc {kept}, piece_ids array<int>, decoded string").select(
        "doc.*", "piece_ids", "decoded")
