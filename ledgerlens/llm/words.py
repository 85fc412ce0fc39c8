"""Vectorised hashing of the words of many texts.

The functions work on Arrow string arrays inside Spark tasks. Texts are
handled in slices of a few hundred kilobytes, so memory does not depend on the
number of rows in a batch; a single text longer than a slice is its own slice.

A word is a maximal run of bytes other than ASCII white space (space, tab to
carriage return). Hashes are 64-bit and do not depend on the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that any of their bits can be used alone."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


#: A random 64-bit value for each byte; white space counts as 0.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_WORD_VALUES = np.where(_SPACE, np.uint64(0), BYTE_VALUES)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for texts of n bytes; slices of the usual size share one table."""
    return powers(1 << max(n, SLICE_BYTES + (SLICE_BYTES >> 1)).bit_length())


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets) of consecutive rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and for each text the index of its first word (one more at the end)."""
    word = ~_SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    start[edges] = word[edges]
    starts = np.flatnonzero(start)
    return starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, with A-Z in lower case."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers_for(len(data))
    sums = np.add.reduceat(_WORD_VALUES[_LOWER[data]] * up[:len(data)], starts)
    return mix(sums * down[starts])


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_MULTIPLIER) + words[k:k + size]
    return mix(out)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-word shingles of each text, as hashes.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    for _, data, offsets in text_slices(texts):
        starts, first = find_words(data, offsets)
        words = hash_words(data, starts)
        grams = hash_ngrams(words, n)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            else:
                yield hash_ngrams(words[a:b], b - a) + np.uint64(b - a) if b > a else grams[:0]
