"""Canonical, length-limited Huffman coding of token ids.

:func:`code_lengths` finds the best code whose longest word has ``MAX_BITS``
bits, so a decoder needs one table look-up per id.  Only the lengths are stored:
a canonical code follows from them.  Every ``CHECKPOINT``-th id's bit offset is
kept beside the bits, which lets a reader start in the middle and lets numpy
decode all stretches of a block at once.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
CHECKPOINT = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each id by package-merge; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    is_id = [np.ones(len(used), bool)]
    row = weights
    for _ in range(max_bits - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        row = both[order]
        is_id.append(order < len(weights))
    # The cheapest 2n - 2 items of the last row make the code; packages open up row by row.
    take = 2 * len(used) - 2
    for flags in reversed(is_id):
        ids = int(flags[:take].sum())
        lengths[used[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), each the previous one plus 1 at its own length."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.int64)
    if len(order):
        steps = np.left_shift(1, int(bits.max()) - bits)
        codes[order] = (np.cumsum(steps) - steps) >> (int(bits.max()) - bits)
    return codes


class Codec:
    """Encodes and decodes id sequences under one set of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.codes = canonical_codes(self.lengths).astype(np.uint64)
        self.bits = max(1, int(self.lengths.max(initial=1)))
        order = np.argsort(self.lengths, kind="stable")
        order = order[self.lengths[order] > 0]
        spans = np.left_shift(1, self.bits - self.lengths[order].astype(np.int64))
        table = np.repeat(order.astype(np.uint32), spans)
        self.table = np.zeros(1 << self.bits, np.uint32)
        self.table[: len(table)] = table

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits (first bit highest) and the bit offsets of ids 0, CHECKPOINT, 2 * CHECKPOINT, ..."""
        if not len(ids):
            return b"", np.zeros(0, np.uint32)
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        start = end - size
        # Each code falls into one or two 64-bit words.
        code, word, shift = self.codes[ids], start >> 6, 64 - (start & 63) - size
        high = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros((int(end[-1]) >> 6) + 2, np.uint64)
        words[word[first]] = np.bitwise_or.reduceat(high, first)
        over = np.flatnonzero(shift < 0)
        words[word[over] + 1] |= code[over] << (64 + shift[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: (int(end[-1]) + 7) // 8], start[::CHECKPOINT].astype(np.uint32)

    def decode(self, bits: bytes, count: int, checkpoints: np.ndarray) -> np.ndarray:
        """The ``count`` ids of a block; all stretches between checkpoints advance together."""
        ids = np.zeros((len(checkpoints), CHECKPOINT), np.uint32)
        data = np.frombuffer(bits + b"\0\0\0\0", np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = checkpoints.astype(np.int64)
        last = len(window) - 1
        for step in range(min(CHECKPOINT, count)):
            # The last stretch may end early; what it reads beyond is cut off below.
            seen = window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32) >> np.uint32(32 - self.bits)
            found = self.table[seen]
            ids[:, step] = found
            at += self.lengths[found]
        return ids.reshape(-1)[:count]
