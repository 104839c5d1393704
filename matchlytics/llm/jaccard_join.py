"""Exact n-gram Jaccard join over parity sketches.

Each document is a set of word shingles.  A sketch deals the set into parts by
hash and XORs the hashes within each part.  One differing shingle changes one
part at most, so the number of parts in which two sketches differ is a lower
bound of the sets' symmetric difference.  Two documents similar enough to link
differ in a limited number of shingles; with more parts than that, at least one
part agrees, and an ordinary equality join on (size band, part, value) finds
every such pair.  Pairs found this way are then compared in full.

Similar sketches agree in several parts, so each may leave out that many less one
of its most frequent parts (the prefix filter).  This drops the parts that
unrelated documents share because of a common line.

Two similar sets may agree in nothing but parts that are empty in both.  Joining on
"this part is empty" would bring unrelated small sets together, so sets with that many empty
parts are dealt anew by another hash, all of them alike.  Only what is still crowded
after the last deal, one set in many billions, joins on its empty parts.

Documents with equal sets are joined once.  What agrees forms clusters, within
which sets are compared in full: in one task where a cluster fits a block.  In a
larger one every set is first compared with the most central one, and only
those that do not link with it are compared with the whole cluster, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.llm.components import connected_components, spanning_forest
from matchlytics.llm.shingles import mix, text_shingles
from matchlytics.llm.storage import sent_if_small, stored

BAND_WIDTH = 1.3  # how much wider a band is than the sizes of two sets that may link
BLOCK = 1024  # sets compared with each other at once
LAST_DEAL = 7  # how often a set may be dealt anew because it fills too few parts


class Band(NamedTuple):
    """Sets of ``low`` to ``high`` shingles, dealt into ``parts``; similar pairs agree in over ``spare`` parts."""

    low: int
    high: int
    parts: int
    spare: int


def size_bands(percent: int, largest: int) -> list[Band]:
    """Overlapping bands such that any two sets that may link share one.

    Sets small enough to link only when equal are in none.
    """
    bands, low = [], 1
    while low <= largest:
        high = int(low * BAND_WIDTH * 100 / percent)
        differ = 2 * high * (100 - percent) // (100 + percent)
        if differ:
            spare = 2 + differ // 8
            bands.append(Band(low, high, differ + 1 + spare, spare))
        # The smallest partner of a set just above this band starts the next one.
        low = max(low + 1, -(-(high + 1) * percent // 100))
    return bands


def _set_keys(starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return sums[starts[1:]] - sums[starts[:-1]]


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_key, n_shingles and set_key (equal for equal sets) of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, starts, hashes in text_shingles(batch.column("text"), words):
                size = len(starts) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, size),
                        batch.column("text_key").slice(first, size),
                        pa.array(np.diff(starts)),
                        pa.array(_set_keys(starts, hashes).view(np.int64)),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key"],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, "doc_id long, text_key long, n_shingles long, set_key long"
    )


class Parts(NamedTuple):
    """Keys of sketch parts, the document of each, how many frequent ones it may leave out, and who is to deal again."""

    keys: np.ndarray
    owners: np.ndarray
    left_out: np.ndarray
    crowded: np.ndarray


def _sketch(band: Band, label: int, deal: int, starts: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> Parts:
    """The parts of ``docs``' sketches in ``band``, dealt in the way that ``deal`` numbers."""
    sizes = starts[docs + 1] - starts[docs]
    many = int(sizes.sum())
    inside = np.repeat(starts[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(many)
    own = hashes[inside]
    # Sort by document and part; the hash's other 32 bits ride along.
    drawn = own >> np.uint64(16) if deal == 0 else mix(own + mix(np.uint64([deal]))) >> np.uint64(32)
    part = drawn * np.uint64(band.parts) >> np.uint64(32)
    place = np.repeat(np.arange(len(docs), dtype=np.uint64), sizes) * np.uint64(band.parts) + part
    order = np.argsort(place, kind="stable")
    place, own = place[order], mix(own[order])
    first = np.flatnonzero(np.diff(place, prepend=~place[:1]))
    value = np.bitwise_xor.reduceat(own, first)
    place = place[first]
    owner = (place // np.uint64(band.parts)).astype(np.int64)
    marks = np.uint64(label << 32) + place % np.uint64(band.parts)
    keys, owners = [mix(value + mix(marks))], [docs[owner]]
    blank = band.parts - np.bincount(owner, minlength=len(docs))
    left_out = [np.maximum(band.spare - blank, 0)[owner]]
    crowded = np.flatnonzero(blank > band.spare)
    if deal == LAST_DEAL:
        for i in crowded:
            empty = np.setdiff1d(np.arange(band.parts), place[owner == i] % np.uint64(band.parts))
            keys.append(mix(mix(np.uint64(label << 32) + empty.astype(np.uint64))))
            owners.append(np.full(len(empty), docs[i]))
            left_out.append(np.zeros(len(empty), np.int64))
    return Parts(np.concatenate(keys), np.concatenate(owners), np.concatenate(left_out), docs[crowded])


def sketch_parts(docs: DataFrame, words: int, bands: list[Band]) -> DataFrame:
    """key, set_key, band and left_out for each part of each set's sketches, once per task and set."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for _, starts, hashes in text_shingles(batch.column(0), words):
                sets, sizes = _set_keys(starts, hashes), np.diff(starts)
                fresh, at = np.unique(sets, return_index=True)
                at = at[~np.isin(fresh, seen)]
                seen = np.union1d(seen, fresh)
                for number, band in enumerate(bands):
                    own = at[(sizes[at] >= band.low) & (sizes[at] <= band.high)]
                    for deal in range(LAST_DEAL + 1):
                        if not len(own):
                            break
                        label = deal * len(bands) + number
                        keys, owners, left_out, own = _sketch(band, label, deal, starts, hashes, own)
                        columns = [keys.view(np.int64), sets[owners].view(np.int64)]
                        columns += [np.full(len(keys), label, np.int16), left_out.astype(np.int16)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c) for c in columns], ["key", "set_key", "band", "left_out"]
                        )

    return docs.select("text").mapInArrow(parts, "key long, set_key long, band short, left_out short")


def agreeing_parts(parts: DataFrame) -> DataFrame:
    """key, set_key: the parts that several sets share, without each sketch's most frequent ones."""
    same = Window.partitionBy("key")
    shared = stored(
        parts.select("*", F.min("set_key").over(same).alias("_low"), F.max("set_key").over(same).alias("_high"), F.count("*").over(same).alias("sets"))
        .where("_low <> _high")
        .drop("_low", "_high")
        .distinct(),
        "shared_parts",
    )
    frequent = Window.partitionBy("set_key", "band").orderBy(F.desc("sets"), "key")
    return shared.withColumn("_rank", F.row_number().over(frequent)).where("_rank > left_out").select("key", "set_key")


def _whole_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """set_key, hashes: the sorted shingle hashes of each wanted set, from one document that has it."""
    owner = F.min(F.struct("doc_id", "text_key"))
    owners = sets.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(owner.alias("of"))
    owners = stored(owners.select("of.doc_id", "of.text_key").distinct(), "set_owners")
    owners = sent_if_small(owners)
    texts = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_key"), "text")
    found = texts.join(owners, F.col("_doc").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")), "left_semi")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, starts, hashes in text_shingles(batch.column(0), words):
                rows = [hashes[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_keys(starts, hashes).view(np.int64)), pa.array(rows, pa.binary())], ["set_key", "hashes"]
                )

    return stored(found.select("text").mapInArrow(collect, "set_key long, hashes binary"), "sets").dropDuplicates(["set_key"])


def similar_pairs(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets have at least ``percent`` of their union in common."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                if len(x) > len(y):
                    x, y = y, x
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = whole.select(F.col("set_key").alias("a"), F.col("hashes").alias("left"))
    right = whole.select(F.col("set_key").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _compare_block(percent: int):
    """Link the visitors of a block with its residents; without visitors, the residents with each other."""

    def compare(table: pa.Table) -> pa.Table:
        visitor = table.column("visitor").to_numpy(zero_copy_only=False)
        keys = table.column("set_key").to_numpy()
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("hashes")]
        rows = np.flatnonzero(visitor) if visitor.any() else np.arange(len(sets))
        columns = np.flatnonzero(~visitor)
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, place, many = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.zeros((len(rows), len(columns)), np.float32)
        # Only shingles that several sets have can be in common; some thousands of them at a time.
        order = np.full(len(values), -1)
        order[many > 1] = np.arange((many > 1).sum())
        place = order[place]
        by_place = np.argsort(place, kind="stable")
        width = 4096
        limits = np.searchsorted(place[by_place], np.arange(0, (many > 1).sum() + width, width))
        for step, (begin, end) in enumerate(zip(limits[:-1], limits[1:])):
            has = np.zeros((len(sets), width), np.float32)
            own = by_place[begin:end]
            has[owner[own], place[own] - step * width] = 1
            common += has[rows] @ has[columns].T
        union = sizes[rows][:, None] + sizes[columns] - common
        left, right = np.nonzero((100 * common >= percent * union) & (keys[rows][:, None] != keys[columns]))
        lowest = spanning_forest(rows[left], columns[right], len(sets))
        linked = lowest != np.arange(len(sets))
        return pa.table({"a": keys[linked], "b": keys[lowest[linked]]})

    return compare


def link_clusters(members: DataFrame, percent: int) -> DataFrame:
    """a, b: links that connect whatever is similar within each cluster (set_key, cluster, parts, hashes)."""
    central = F.max_by("set_key", F.struct("parts", "set_key")).alias("centre")
    sizes = stored(
        members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), central), "cluster_sizes"
    )
    large = sizes.where("blocks > 1")
    spokes = members.join(large, "cluster").where("set_key <> centre").select(F.col("set_key").alias("a"), F.col("centre").alias("b"))
    central_links = stored(similar_pairs(spokes, members, percent), "central_links")

    linked = central_links.select(F.col("a").alias("set_key"))
    own = F.pmod("set_key", F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.join(sizes, "cluster").select("cluster", "set_key", "hashes", "blocks", own.alias("own"), every.alias("every"))
    # Sets that the centre does not link visit all blocks of their cluster.
    visitors = placed.where("blocks > 1").join(linked, "set_key", "left_anti")
    rows = visitors.select("cluster", F.col("own").alias("row")).distinct()
    residents = placed.where("blocks = 1").select("cluster", F.lit(0).alias("row"), F.col("own").alias("column"), "set_key", "hashes")
    visited = placed.where("blocks > 1").join(rows, "cluster").select("cluster", "row", F.col("own").alias("column"), "set_key", "hashes")
    visiting = visitors.select("cluster", F.col("own").alias("row"), F.explode("every").alias("column"), "set_key", "hashes")
    blocks = residents.union(visited).withColumn("visitor", F.lit(False)).union(visiting.withColumn("visitor", F.lit(True)))
    met = blocks.groupBy("cluster", "row", "column").applyInArrow(_compare_block(percent), "a long, b long")
    return stored(met, "cluster_links").union(central_links)


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) into components of similar documents.

    Two documents link when their sets of ``words``-word shingles have at least
    ``percent`` per cent of their union in common.  Returns one row per row of
    ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.  text_key (the text's xxhash64) and component_key tell rows and components apart where
    ids repeat or are missing.

    A text of fewer words is a single shingle.  A document without words, or
    with a null text, links with nothing and is its own component.  Repeated rows
    link with each other.  Further columns are ignored; an empty table gives no rows.
    """
    sets = stored(document_sets(docs, words), "document_sets")
    largest = sets.agg(F.max("n_shingles")).first()[0] or 0
    bands = size_bands(percent, largest)
    agreeing = stored(agreeing_parts(sketch_parts(docs, words, bands)), "agreeing_parts")
    pivots = agreeing.groupBy("key").agg(F.min("set_key").alias("b"))
    clusters = connected_components(agreeing.join(pivots, "key").select(F.col("set_key").alias("a"), "b"))
    counted = agreeing.groupBy("set_key").agg(F.count("*").alias("parts"))
    clusters = stored(
        clusters.select(F.col("node").alias("set_key"), F.col("component").alias("cluster")).join(counted, "set_key"), "clusters"
    )
    whole = _whole_sets(docs, sets, clusters.select("set_key"), words)
    links = link_clusters(stored(clusters.join(whole, "set_key"), "cluster_members"), percent)
    groups = stored(connected_components(links), "components")

    # The empty set links with nothing, not even another empty set.
    first = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    named = first.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "first", F.coalesce("component", "set_key").alias("component")
    )
    named = stored(named, "named_sets")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(named.join(smallest, "component").select("set_key", "component_id", "component"), "named_sets")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), "text_key", F.col("component").alias("component_key")
    )
