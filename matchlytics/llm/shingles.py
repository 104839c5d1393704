"""Hashed word shingles of Arrow text columns, computed by numpy over the raw UTF-8 bytes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
word's hash comes from a running polynomial over the whole chunk, so no word is
ever cut out as a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_DOCS = 1 << 15
HASH_BITS = 48  # of a shingle's hash; the upper 16 bits hold its document while sorting

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


class Shingles(NamedTuple):
    """Distinct shingle hashes of consecutive documents: those of ``i`` are ``hashes[starts[i]:starts[i + 1]]``."""

    first: int
    starts: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over their range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """The base's powers 0 to n - 1 and their inverses modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS


class Words(NamedTuple):
    """The words of consecutive documents: those of ``i`` are ``at[i]`` to ``at[i + 1]``."""

    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``longest`` bytes."""
        last = self.last if longest is None else np.minimum(self.last, self.first + longest)
        values = (self.sums[last] - self.sums[self.first]) * _POWERS[1][self.first]
        return mix(values + (last - self.first).astype(np.uint64))


def find_words(data: np.ndarray, ends: np.ndarray) -> Words:
    """The words in the bytes ``data``; ``ends`` are the boundaries of its documents."""
    space = _SPACE[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = ends[(ends > 0) & (ends < len(data))]
    before[0] = after[-1] = True
    before[inner], after[inner - 1] = True, True
    word = ~space
    first = np.flatnonzero(word & before)
    last = np.flatnonzero(word & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _powers(len(data))[0][: len(data)], out=sums[1:])
    return Words(first, last, np.searchsorted(first, ends), sums)


def _fold(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each of ``first``, in order."""
    value = np.full(len(first), width, np.uint64)
    for i in range(width):
        value = (value ^ words[first + i]) * np.uint64(0x9FB21C651E98DF25)
        value ^= value >> np.uint64(32)
    return value


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (index of the first, their UTF-8 bytes, boundaries); null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        stop = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, first + 1), first + CHUNK_DOCS, len(column))
        yield first, raw[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first]
        first = stop


def text_shingles(column: pa.Array, width: int) -> Iterator[Shingles]:
    """Distinct shingles of ``width`` words of each text, in chunks of bounded size.

    A text with fewer words is one shingle; one without words, or null, has none.
    """
    for first, data, ends in text_chunks(column):
        if not len(data):
            yield Shingles(first, np.zeros(len(ends), np.int64), np.zeros(0, np.uint64))
            continue
        found = find_words(data, ends)
        words, at, counts = found.hashes(), found.at, np.diff(found.at)
        keys = []
        for size in range(1, width + 1):
            docs = np.flatnonzero(counts >= width if size == width else counts == size)
            many = counts[docs] - size + 1
            begin = np.repeat(at[docs] - np.cumsum(many) + many, many) + np.arange(many.sum())
            owner = np.repeat(docs.astype(np.uint64), many)
            keys.append(owner << np.uint64(HASH_BITS) | _fold(words, begin, size) >> np.uint64(64 - HASH_BITS))
        key = np.sort(np.concatenate(keys))
        key = key[np.flatnonzero(np.diff(key, prepend=~key[:1]))]
        limits = np.arange(len(ends), dtype=np.uint64) << np.uint64(HASH_BITS)
        yield Shingles(first, np.searchsorted(key, limits), key & np.uint64((1 << HASH_BITS) - 1))
