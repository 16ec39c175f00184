"""Words and shingles of many texts at once, as numpy arrays of 64-bit hashes.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Texts arrive as an Arrow string array and
are read from its buffers, so no Python string is made per word. Two different
words share a hash with odds of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
"""Texts are hashed in runs of about this many bytes, which bounds the working memory."""

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = _EXACT.copy()
_LOWERED[65:91] = _EXACT[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and shared by all chunks."""

    up = _powers(_BASE, 1)
    down = _powers(1, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            cls.up = _powers(_BASE, size)
            cls.down = _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


@dataclass
class Words:
    """The words of consecutive texts.

    ``first`` is the position of the chunk's first text in its array; text
    ``i`` of the chunk has the words ``bounds[i]`` to ``bounds[i + 1]``, with
    byte positions ``start`` and ``end`` in ``data``; ``text_bounds`` are the
    texts' own byte positions. ``running`` holds the running byte hash.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray
    running: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans, equal for equal bytes."""
        return mix((self.running[end] - self.running[start]) * _Powers.upto(len(self.data) + 1)[1][start])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than texts) and UTF-8 bytes of a string array; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), data


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of up to ``limit`` bytes; a longer text is a run of its own."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), n)
        yield low, high
        low = high


def words_of(texts: pa.Array, lower: bool = True, limit: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of all texts, in chunks; with ``lower``, ASCII capitals count as small letters."""
    value = _LOWERED if lower else _EXACT
    offsets, data = text_buffers(texts)
    for low, high in chunks(offsets, limit):
        at = offsets[low : high + 1] - offsets[low]
        part = data[offsets[low] : offsets[high]]
        edge = np.ones(len(part) + 1, bool)
        inside = ~_SPACE[part]
        edge[1:-1] = False
        edge[at] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value[part] * _Powers.upto(len(part) + 1)[0][: len(part)], out=running[1:])
        words = Words(low, np.searchsorted(start, at), np.zeros(0, np.uint64), start, end, part, at, running)
        words.hashes = words.span_hashes(start, end)
        yield words


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling hashes of every ``n`` consecutive words; runs across texts are for the caller to drop."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k : k + size]
    return mix(out)


def shingle_sets(words: Words, n: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct ``n``-word shingles, sorted.

    A text with fewer words has its whole word sequence as the one shingle; a
    text without words has none.
    """
    rolled = ngrams(words.hashes, n)
    for low, high in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if high - low >= n:
            found = np.sort(rolled[low : high - n + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif high > low:
            yield ngrams(words.hashes[low:high], high - low) ^ np.uint64(high - low)
        else:
            yield np.zeros(0, np.uint64)
