"""Word and window hashes of whole Arrow text columns, computed in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Every word gets a 64-bit hash, and a window of ``k``
consecutive words gets a rolling (Rabin-Karp) hash from prefix sums over the word
hashes, so neither step loops over words in Python. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
SLICE_BYTES = 512 << 10

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=16)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse for i < n; tables are kept in powers-of-two sizes."""
    size = 1 << max(16, int(n).bit_length())
    return _powers(base, size)[:n], _powers(pow(base, -1, 1 << 64), size)[:n]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the byte offset of every row; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer row forms a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, min(stop, rows)
        start = stop


def hashed_words(texts: pa.Array, lower: bool = False, cuts=None) -> Iterator[tuple[np.ndarray, ...]]:
    """The words of all rows, some rows at a time.

    Yields each word's hash, the bytes where it begins and ends in the column's text, and the
    number of words of every row. ``cuts`` may tell, for an array of bytes, before which of
    them a word is cut in two.
    """
    data, offsets = text_buffers(texts)
    for start, stop in slices(offsets, SLICE_BYTES):
        lo, hi = offsets[start], offsets[stop]
        part = data[lo:hi]
        bounds = offsets[start:stop + 1] - lo
        if not len(part):
            none = np.zeros(0, np.int64)
            yield none.astype(np.uint64), none, none, np.zeros(stop - start, np.int64)
            continue
        word = ~IS_SPACE[part]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        if cuts:
            cut = cuts(part) & word
            first |= cut
            last[:-1] |= cut[1:] & word[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(part))]
        first[inner] = word[inner]  # a word never runs on into the next row
        last[inner - 1] = word[inner - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if lower:
            part = LOWER_ASCII[part]
        up, down = powers(BYTE_BASE, len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        value = (sums[ends] - sums[begins]) * down[begins]
        hashes = mix(value + (ends - begins).astype(np.uint64) * np.uint64(WINDOW_BASES[0]))
        yield hashes, begins + lo, ends + lo, np.diff(np.searchsorted(begins, bounds))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and the number of words of every row."""
    parts = [(hashes, counts) for hashes, _, _, counts in hashed_words(texts, lower)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, counts = map(np.concatenate, zip(*parts))
    return hashes, counts


def window_hashes(words: np.ndarray, size: int, base: int = WINDOW_BASES[0]) -> np.ndarray:
    """Rolling hash of every ``size`` consecutive word hashes, rows not regarded."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(base, len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:len(words) - size + 1])


def windows_of_rows(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the windows that lie in one row, and each window's row."""
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    per_row = np.maximum(counts - size + 1, 0)
    first_word = np.cumsum(counts) - counts
    first_window = np.cumsum(per_row) - per_row
    return np.arange(len(rows)) + (first_word - first_window)[rows], rows
