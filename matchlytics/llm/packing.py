"""Best-fit packing of tokenized documents into training sequences.

Documents are cut into pieces of at most ``capacity`` tokens.  Best-fit
decreasing is planned over the histogram of piece lengths, which has at most
``capacity`` entries however many documents there are: a step places *all*
pieces of one length, moving whole runs of equally filled sequences at once.
The plan says, for each length, which ranks go to which sequences.  Each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.ranks import number_within
from matchlytics.llm.storage import stored
from matchlytics.llm.token_ids import encoder

PIECES = "doc_id long, piece int, start long, length int"
PIECES_PER_BLOCK = 20_000  # numbered by one task at a time
ROWS_PER_BATCH = 2_000  # of pieces with their ids, which bounds a task's memory


class Run(NamedTuple):
    """Pieces ``first_rank, first_rank + 1, ...`` of one length and where they go.

    Piece ``first_rank + i`` goes to sequence ``first_sequence + i // per_sequence``
    at ``offset + (i % per_sequence) * length``.
    """

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over counts: runs for every piece in ``histogram`` (length -> pieces)."""
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, how many)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        free = length
        while left and free <= capacity:
            # The fullest sequences that still have room for this length come first.
            runs = room.get(free)
            if not runs:
                free += 1
                continue
            first, many = runs.pop()
            fits = free // length
            whole, rest = divmod(left, fits)
            used = min(many, whole)
            if used:
                plan.append(Run(length, rank, first, fits, capacity - free))
                room.setdefault(free - fits * length, []).append((first, used))
                rank, left = rank + used * fits, left - used * fits
            if used < many:
                if rest and left == rest:
                    plan.append(Run(length, rank, first + used, rest, capacity - free))
                    room.setdefault(free - rest * length, []).append((first + used, 1))
                    rank, left, used = rank + rest, 0, used + 1
                if used < many:
                    room[free].append((first + used, many - used))
        if left:
            fits = capacity // length
            whole, rest = divmod(left, fits)
            plan.append(Run(length, rank, sequences, fits, 0))
            if whole:
                room.setdefault(capacity - fits * length, []).append((sequences, whole))
            if rest:
                room.setdefault(capacity - rest * length, []).append((sequences + whole, 1))
            sequences += whole + (rest > 0)
    return plan


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize (doc_id, text) and cut into pieces; only the first of several may be shorter.

    ``packed_ids`` has two bytes for each id where that is enough, and else four.
    """

    names = ["doc_id", "piece", "start", "length", "packed_ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.uint32(end_id).tobytes()
        rows = []

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                n = len(ids)
                raw = (ids.astype("<u2") if ids.max() < 1 << 16 else ids).tobytes()
                width = len(raw) // n
                at, piece = 0, 0
                while at < n:
                    size = (n - at - 1) % capacity + 1 if at == 0 else capacity
                    rows.append((doc_id, piece, at, size, raw[width * at : width * (at + size)]))
                    at, piece = at + size, piece + 1
                if len(rows) >= ROWS_PER_BATCH:
                    yield full()
                    rows = []
        if rows:
            yield full()

    return docs.select("doc_id", "text").mapInArrow(cut, f"{PIECES}, packed_ids binary")


def unpacked(packed: pa.Array, lengths: pa.Array) -> pa.Array:
    """The lists of ids that ``packed_ids`` holds."""
    sizes = lengths.to_pylist()
    ids = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4") for x, n in zip(packed.to_pylist(), sizes)]
    ends = np.cumsum([0, *sizes], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) into sequences of at most ``capacity``.

    Returns one row per piece: doc_id, piece, start, length, ids (its token ids),
    sequence_id and offset.  A sequence is the ids of its pieces by offset, see
    :func:`joined_sequences`.
    Every document ends with ``end_id``, so a null or empty text is one piece of
    one token.  Repeated rows and ids are packed like any others; further
    columns of ``docs`` are ignored; an empty table gives no rows.
    """
    pieces = stored(document_pieces(docs, tokenizer, end_id, capacity), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)
    ranked = number_within(pieces, "length", ["doc_id", "piece", "packed_ids"], rows=PIECES_PER_BLOCK)
    by_length: dict[int, np.ndarray] = {
        length: np.array([run[1:] for run in plan if run.length == length], dtype=np.int64) for length in histogram
    }
    # The plan's size depends on the capacity, not on the documents.
    shared = docs.sparkSession.sparkContext.broadcast(by_length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # a worker that has tokenized still holds the words it met
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for size in np.unique(length):
                own = np.flatnonzero(length == size)
                runs = shared.value[int(size)]
                run = runs[np.searchsorted(runs[:, 0], rank[own], side="right") - 1]
                i = rank[own] - run[:, 0]
                sequence[own] = run[:, 1] + i // run[:, 2]
                offset[own] = run[:, 3] + i % run[:, 2] * size
            placed = pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )
            for first in range(0, len(rank), ROWS_PER_BATCH):
                some = placed.slice(first, ROWS_PER_BATCH)
                yield some.set_column(4, "ids", unpacked(some.column("packed_ids"), some.column("length")))

    placed = ranked.select("doc_id", "piece", "start", "length", "packed_ids", "rank").mapInArrow(
        place, f"{PIECES}, ids array<int>, sequence_id long, offset long"
    )
    return placed.withColumn("length", F.col("length").cast("long"))


def joined_sequences(placed: DataFrame) -> DataFrame:
    """sequence_id, ids: the training sequences that the pieces of :func:`pack_documents` make up."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("ids"))
