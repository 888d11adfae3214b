"""Hashed word shingles of many texts at once, in numpy."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; A-Z have those of a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin and end among them.

    Words are runs of anything but blanks (space, tab, line breaks), with A-Z
    read as a-z. A word's hash is a polynomial in its bytes, taken from
    running sums over the whole buffer, so no Python code runs per word.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    cuts = offsets - offsets[0]
    powers, inverse = _powers(1 << max(20, (size - 1).bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:size], out=sums[1:])
    blank = np.ones(size + 1, bool)
    blank[1:] = _BLANK[data]
    first = blank[:-1].copy()
    first[cuts[cuts < size]] = True
    starts = np.flatnonzero(first & ~blank[1:])
    last = np.ones(size, bool)
    last[:-1] = blank[2:]
    last[cuts[cuts > 0] - 1] = True
    ends = np.flatnonzero(last & ~blank[1:]) + 1
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, cuts)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    that is null or without words has none.
    """
    words, cuts = word_hashes(texts)
    rolled = words[: max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        rolled = rolled * _STEP + words[k : k + len(rolled)]
    rolled = mix(rolled)
    for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if stop - start >= size:
            yield np.unique(rolled[start : stop - size + 1])
        elif stop > start:
            short = np.array([stop - start], np.uint64)
            for w in words[start:stop]:
                short = mix(short * _STEP + w)
            yield short
        else:
            yield words[:0]
