"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

Records are hashed by their text into a fixed number of slots, so equal texts
share a slot.  Bytes are summed per slot and slots are assigned to shards so
that the shards' bytes come out nearly equal.  Rebalancing edits the map and
moves as few slots as it can; records never change their slot.

A slot that exceeds a whole shard (a text copied very often) would unbalance
any map.  It alone is split into parts by record id, and the map has one
entry for each part.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.ranks import number_within
from matchlytics.llm.storage import stored

SLOT_MAP = "version int, slot int, part int, parts int, shard int, bytes long"
PLACE = ("size", "virtual_slot", "part", "shard", "slot")
RECORD_OVERHEAD = 8
DOCUMENTS_PER_BLOCK = 10_000  # numbered by one task at a time

Piece = tuple[int, int]  # slot, part


def assign(sizes: dict[Piece, int], shards: int) -> dict[Piece, int]:
    """Largest piece first, each to the emptiest shard."""
    heap = [(0, shard) for shard in range(shards)]
    owners = {}
    for piece in sorted(sizes, key=lambda p: (-sizes[p], p)):
        load, shard = heapq.heappop(heap)
        owners[piece] = shard
        heapq.heappush(heap, (load + sizes[piece], shard))
    return owners


def rebalance(sizes: dict[Piece, int], owners: dict[Piece, int], shards: int, slack: float = 0.01) -> dict[Piece, int]:
    """Edit ``owners`` for ``shards`` shards, moving pieces only off shards above the mean.

    Pieces without an owner, or whose shard no longer exists, are placed first.
    """
    owners = {p: s for p, s in owners.items() if p in sizes and s < shards}
    load = [0] * shards
    for piece, shard in owners.items():
        load[shard] += sizes[piece]
    most = (1 + slack) * sum(sizes.values()) / shards
    homeless = [p for p in sizes if p not in owners]
    for piece in sorted(owners, key=lambda p: (sizes[p], p)):
        shard = owners[piece]
        if load[shard] - sizes[piece] >= most:
            load[shard] -= sizes[piece]
            homeless.append(piece)
    # What still exceeds the mean gives up its smallest pieces.
    for piece in sorted((p for p in owners if p not in set(homeless)), key=lambda p: (sizes[p], p)):
        shard = owners[piece]
        if load[shard] > most:
            load[shard] -= sizes[piece]
            homeless.append(piece)
    heap = [(bytes_, shard) for shard, bytes_ in enumerate(load)]
    heapq.heapify(heap)
    for piece in sorted(homeless, key=lambda p: (-sizes[p], p)):
        bytes_, shard = heapq.heappop(heap)
        owners[piece] = shard
        heapq.heappush(heap, (bytes_ + sizes[piece], shard))
    return owners


def hashed_records(docs: DataFrame, slots: int) -> DataFrame:
    """``docs`` with the size and virtual slot of each record; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "size": (F.octet_length(text) + RECORD_OVERHEAD).cast("long"),
            "virtual_slot": F.pmod(F.xxhash64(text), F.lit(slots)).cast("int"),
        }
    )


def _with_parts(records: DataFrame, parts: dict[int, int]) -> DataFrame:
    """Add ``part``: 0, or one of the parts of a split slot by record id."""
    if not parts:
        return records.withColumn("part", F.lit(0))
    split = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
    count = F.coalesce(split[F.col("virtual_slot")], F.lit(1))
    return records.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), count).cast("int"))


def slot_map(records: DataFrame, shards: int, earlier: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map for ``records`` (see :func:`hashed_records`).

    Without an ``earlier`` map every slot is assigned afresh; with one, only as
    many slots move as balance needs.  The map has at most one row per slot and
    part, whatever the number of records, and is what gets stored.
    """
    by_slot = {r[0]: r[1] for r in records.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    largest = max(1.0, sum(by_slot.values()) / shards)
    before = earlier.collect() if earlier is not None else []
    parts = {r["slot"]: r["parts"] for r in before if r["parts"] > 1}
    for slot, size in by_slot.items():
        if size > largest and slot not in parts:
            parts[slot] = int(size // largest) + 1
    sizes = {
        (r[0], r[1]): r[2]
        for r in _with_parts(records, parts).groupBy("virtual_slot", "part").agg(F.sum("size")).collect()
    }
    if before:
        owners = rebalance(sizes, {(r["slot"], r["part"]): r["shard"] for r in before}, shards)
    else:
        owners = assign(sizes, shards)
    version = 1 + max((r["version"] for r in before), default=0)
    rows = [(version, s, p, parts.get(s, 1), owners[s, p], sizes[s, p]) for s, p in sorted(owners)]
    return records.sparkSession.createDataFrame(rows, SLOT_MAP)


def place_records(records: DataFrame, current: DataFrame) -> DataFrame:
    """``records`` with the shard that the map ``current`` gives their slot."""
    parts = {r[0]: r[1] for r in current.where("parts > 1").select("slot", "parts").distinct().collect()}
    # At most one row per slot and part.
    owners = F.broadcast(current.select(F.col("slot").alias("virtual_slot"), "part", "shard"))
    return _with_parts(records, parts).join(owners, ["virtual_slot", "part"])


def shard_documents(docs: DataFrame, shards: int = 24, slots: int = 8192) -> tuple[DataFrame, DataFrame]:
    """Deal ``docs`` (doc_id, text and any others) into ``shards`` of nearly equal bytes.

    Returns the documents with all their columns, and the stored slot map.  Each
    document has its size, virtual_slot, part, shard, and ``slot``, its gapless
    place in the shard; these replace columns of the same names.  Write the
    documents with ``partitionBy("shard")`` to get a folder for each shard.
    Equal texts share a shard unless their slot holds more than a whole one.
    Null ids and texts and repeated rows are allowed; an empty table gives an
    empty map and no documents.
    """
    records = stored(hashed_records(docs.drop(*PLACE), slots), "records")
    current = stored(slot_map(records, shards), "slot_map")
    placed = place_records(records, current).withColumn("_text", F.xxhash64("text"))
    numbered = number_within(placed, "shard", ["doc_id", "_text"], name="slot", rows=DOCUMENTS_PER_BLOCK)
    return numbered.drop("_text"), current
