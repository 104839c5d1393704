"""Cross-entropy difference between a target and a background language model.

Both models count words and pairs of neighbouring words over one vocabulary, which
is every word of every document, so what they know grows with the corpus.  The background
learns from all documents and the target from the wanted ones.  The background's counts
are scaled to the target's total, so smoothing treats both alike.  A document's score is
the target model's loss minus the background model's, summed over its words and pairs, for
each word: the lower, the closer to the target.  A document's own words are taken out of
both models before they judge it, or else it would resemble whatever it was counted in.

Every document's words and pairs meet their counts in one shuffle by ranges of their hashes.
The frequent ones would be hot keys there.  No more than ``1 / FREQUENT`` can be that
frequent, so their counts go to every task instead.  The rest travels in packed arrays, one for each
stretch of text and range, and only what several documents have travels back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.shingles import HASH_BITS, find_words, mix, text_chunks
from matchlytics.llm.storage import stored

FREQUENT = 2.0**-16  # share of all words and pairs from which one counts as frequent
SMOOTHING = 0.5  # added to every count
RANGE_GRAMS = 1 << 20  # words and pairs that one range of hashes has on average
_DOC_BITS = np.uint64(64 - HASH_BITS)  # below a hash, for its document's place in a stretch of text


class FrequentGrams(NamedTuple):
    """Sorted hashes with their counts in the background and the target, and the target's share of all."""

    grams: np.ndarray
    background: np.ndarray
    target: np.ndarray
    scale: float

    def places(self, grams: np.ndarray) -> np.ndarray:
        """Where each of ``grams`` stands here, or -1."""
        if not len(self.grams):
            return np.full(len(grams), -1)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, at, -1)


def text_grams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and pairs, the document of each, and every document's number of words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(ends) - 1, np.int64)
    found = find_words(data, ends)
    words, sizes = found.hashes(), np.diff(found.at)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    beside = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[beside]
    return (np.concatenate([words, pairs]) >> _DOC_BITS).view(np.int64), np.concatenate([owner, owner[1:][beside]]), sizes


def frequent_grams(docs: DataFrame) -> tuple[FrequentGrams, int]:
    """Words and pairs that make up at least ``FREQUENT`` of ``docs`` (text, wanted), counted exactly, and the number of all.

    What is frequent overall has at least half of its occurrences in stretches of text where it is
    half as frequent.  The first scan adds up only those; the second counts what this leaves.
    """

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, ends in text_chunks(batch.column("text")):
                grams, many = np.unique(text_grams(data, ends)[0], return_counts=True)
                total = int(many.sum())
                keep = many >= FREQUENT / 2 * total
                columns = [pa.array([*grams[keep].tolist(), None], pa.int64()), pa.array([*many[keep].tolist(), total], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "n"])

    sums = docs.select("text").mapInArrow(often, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    sums = stored(sums, "often_in_a_stretch")
    total = sums.where("gram is null").agg(F.sum("n")).first()[0] or 0
    kept = sums.where(F.col("gram").isNotNull() & (F.col("n") >= FREQUENT / 2 * total)).select("gram").toArrow()
    candidates = FrequentGrams(np.sort(kept.column("gram").to_numpy()), np.zeros(0), np.zeros(0), 0.0)
    size = len(candidates.grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        background, target = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
        for batch in batches:
            wanted = batch.column("wanted").to_numpy(zero_copy_only=False)
            for first, data, ends in text_chunks(batch.column("text")):
                grams, owner, _ = text_grams(data, ends)
                place = candidates.places(grams)
                chosen = place[wanted[first + owner]]
                background += np.bincount(place + 1, minlength=size + 1)
                target += np.bincount(chosen + 1, minlength=size + 1)
        columns = [pa.array(np.arange(size + 1)), pa.array(background), pa.array(target)]
        yield pa.RecordBatch.from_arrays(columns, ["place", "background", "target"])

    rows = docs.select("text", "wanted").mapInArrow(count, "place long, background long, target long")
    found = rows.groupBy("place").agg(F.sum("background").alias("b"), F.sum("target").alias("t")).orderBy("place").toArrow()
    background, target = (found.column(name).to_numpy() for name in ("b", "t"))
    scale = float(target.sum() / max(background.sum(), 1))
    often = background[1:] >= FREQUENT * total
    return FrequentGrams(candidates.grams[often], background[1:][often], target[1:][often], scale), total


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each part of ``values``; ``starts`` are the boundaries."""
    offsets = (starts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _halves(values: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
    """16-bit ``values`` as two binary columns, because their upper bytes hardly change and compress well alone."""
    return [_packed((values >> shift).astype(np.uint8), starts) for shift in (0, 8)]


def _joined(low: pa.ChunkedArray, high: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values that :func:`_halves` divided, and how many each row has."""
    values, many = _unpacked(low, np.uint8)
    return values.astype(np.int64) | _unpacked(high, np.uint8)[0].astype(np.int64) << 8, many


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values in all of a binary column, and how many each row has."""
    raw = [value or b"" for value in column.to_pylist()]
    return np.frombuffer(b"".join(raw), kind), np.fromiter(map(len, raw), np.int64, len(raw)) // np.dtype(kind).itemsize


def _lists(values: pa.Array, rows: int) -> pa.Array:
    """``values`` as the list of the first of ``rows`` rows; the others have none."""
    return pa.ListArray.from_arrays(pa.array([0, *[len(values)] * rows], pa.int32()), values)


def score_documents(docs: DataFrame, wanted: Column) -> DataFrame:
    """Score each of ``docs`` (doc_id, text) by its likeness to those for which ``wanted`` holds.

    Returns doc_id, n_words and loss_difference, the mean over the words in nats;
    negative means closer to the wanted documents than to ``docs`` at large.
    Words are what stands between white space, with A-Z lower-cased.  The result does not
    depend on how the rows are dealt into files.
    Null and empty texts score 0, as does everything when no document is wanted; a
    null ``wanted`` counts as false.  Repeated rows count as often as they occur and are
    scored each.  Further columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text", F.coalesce(wanted, F.lit(False)).alias("wanted"))
    model, total = frequent_grams(texts)
    frequent, scale = docs.sparkSession.sparkContext.broadcast(model), model.scale
    ranges = min(max(64, total // RANGE_GRAMS), 1 << 15)

    names = ["row", "owner", "owner_high", "high", "highest", "low", "own", "doc_id", "n_words", "score"]

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each stretch of text, one row with its documents and their frequent part's score, and one per range."""
        known = frequent.value
        for batch in batches:
            flags = batch.column("wanted").to_numpy(zero_copy_only=False)
            for first, data, ends in text_chunks(batch.column("text")):
                grams, owner, sizes = text_grams(data, ends)
                keys = np.sort(grams.view(np.uint64) << _DOC_BITS | owner.astype(np.uint64))
                start = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                own, keys = np.diff(start, append=len(keys)), keys[start]
                grams, owner = (keys >> _DOC_BITS).view(np.int64), keys.astype(np.uint16)
                place = known.places(grams)
                often = place >= 0
                at, mine, whose = place[often], own[often], owner[often]
                others = np.log((known.background[at] - mine) * known.scale + SMOOTHING)
                others -= np.log(known.target[at] - mine * flags[first + whose.astype(np.int64)] + SMOOTHING)
                score = np.bincount(whose, mine * others, minlength=len(sizes))
                grams, own, owner = grams[~often], own[~often], owner[~often]
                own = np.where(flags[first + owner.astype(np.int64)], -own, own)
                part = grams * ranges >> HASH_BITS
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                bounds = np.concatenate([[0], starts, [len(grams)]])
                row = batch.column("row")[first].as_py()
                columns = [
                    # The documents themselves take part in no count, so their range only has to spread evenly.
                    pa.array(np.concatenate([[int(mix(np.array([row], np.uint64))[0]) % ranges], part[starts]])),
                    pa.array(np.full(len(bounds) - 1, row)),
                    *_halves(owner, bounds),
                    *_halves(grams >> 32, bounds),
                    _packed(grams.astype(np.uint32), bounds),
                    _packed(own.astype(np.int32), bounds),
                    _lists(batch.column("doc_id").slice(first, len(sizes)), len(bounds) - 1),
                    _lists(pa.array(sizes), len(bounds) - 1),
                    _lists(pa.array(score, pa.float64()), len(bounds) - 1),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", *names])

    def judge(table: pa.Table) -> pa.Table:
        """Count one range's words and pairs over all documents, and return what each means for its document."""
        owner, many = _joined(table["owner"], table["owner_high"])
        grams = _joined(table["high"], table["highest"])[0] << 32 | _unpacked(table["low"], np.uint32)[0]
        signed = _unpacked(table["own"], np.int32)[0].astype(np.int64)
        own, chosen = np.abs(signed), np.maximum(-signed, 0)
        which = np.unique(grams, return_inverse=True)[1]
        background, target = np.bincount(which, own)[which] - own, np.bincount(which, chosen)[which] - chosen
        loss = own * (np.log(background * scale + SMOOTHING) - np.log(target + SMOOTHING))
        told = loss != 0  # what no other document has says nothing; it need not travel back
        bounds = np.concatenate([[0], np.cumsum(told)])[np.concatenate([[0], np.cumsum(many)])]
        columns = [*_halves(owner[told], bounds), _packed(loss[told].astype(np.float32), bounds)]
        same = ["row", "doc_id", "n_words", "score"]
        return pa.table([*columns, *(table[name] for name in same)], ["owner", "owner_high", "loss", *same])

    def add(table: pa.Table) -> pa.Table:
        """The documents of one stretch of text with the sum of all that was said about them."""
        docs, words, score = (table[name].combine_chunks().flatten() for name in ("doc_id", "n_words", "score"))
        owner, loss = _joined(table["owner"], table["owner_high"])[0], _unpacked(table["loss"], np.float32)[0]
        sums = score.to_numpy() + np.bincount(owner, loss, minlength=len(docs))
        return pa.table([docs, words, pa.array(sums / np.maximum(words.to_numpy(), 1))], ["doc_id", "n_words", "loss_difference"])

    lists = "doc_id array<long>, n_words array<long>, score array<double>"
    parts = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        divide, f"part long, row long, {', '.join(f'{name} binary' for name in names[1:7])}, {lists}"
    )
    judged = parts.groupBy("part").applyInArrow(judge, f"owner binary, owner_high binary, loss binary, row long, {lists}")
    return judged.groupBy("row").applyInArrow(add, "doc_id long, n_words long, loss_difference double")
