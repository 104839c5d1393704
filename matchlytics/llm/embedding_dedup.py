"""Near-duplicate embeddings through an inverted multi-index.

The two halves of a vector are quantised by independent codebooks, whose
product is a fine grid of cells.  A vector belongs to one cell and visits the
nearest ones: a multi-sequence traversal takes half-cells in order of their
distance and stops at the radius that reaches the target share of neighbours.
Vectors that meet in a cell are compared in double precision.

Only the codebooks and the radius come from a sample; every vector is indexed
and visits.  Equal vectors are indexed once.  Crowded cells are split into
blocks, and a block returns counts and a spanning forest instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.components import connected_components, spanning_forest
from matchlytics.llm.storage import stored

SAMPLE = 16_384  # vectors that the codebooks are fitted on, at most
PER_CELL = 64  # vectors for each cell of the grid, on average
CODEWORDS = (8, 1024)  # fewest and most in a codebook
BLOCK = 2048  # vectors compared with each other at once

VISITS = "group_key long, cell long, visitor boolean, home boolean, vector_key long, copies long, vector binary"


class Grid(NamedTuple):
    """Codebooks of the two halves, and how far a vector looks beyond its own cell."""

    first: np.ndarray
    second: np.ndarray
    radius: float


def fit_codebook(points: np.ndarray, size: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Lloyd's k-means; a codeword that loses all points stays where it is."""
    words = points[rng.choice(len(points), size, replace=len(points) < size)].copy()
    for _ in range(steps):
        nearest = _distances(points, words).argmin(axis=1)
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(words)
        np.add.at(total, nearest, points)
        words[count > 0] = total[count > 0] / count[count > 0, None]
    return words


def _distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ words.T + (words**2).sum(1)


def _crossings(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's own codeword, and how far it is from the border of every other one's region."""
    far = _distances(points, words)
    own = far.argmin(axis=1)
    apart = np.sqrt(np.maximum(_distances(words, words), 0))[own]
    beyond = np.maximum(far - far[np.arange(len(points)), own][:, None], 0)
    return own, np.divide(beyond, 2 * apart, out=np.zeros_like(beyond), where=apart > 0)


def fit_grid(sample: np.ndarray, vectors: int, similarity: float, recall: float) -> Grid:
    """Codebooks from unit vectors, and the radius within which ``recall`` of neighbours are met.

    The neighbours tried are at the similarity limit exactly, the hardest ones to meet.  Each is a
    vector turned towards another one of the sample, because neighbours differ along the directions in
    which the data vary.  Those may be few, and then lead across more borders than random ones.
    """
    rng = np.random.default_rng(7)
    half = sample.shape[1] // 2
    size = int(np.clip(2 ** round(np.log2(max(1, vectors / PER_CELL)) / 2), *CODEWORDS))
    first, second = (fit_codebook(x, size, rng) for x in (sample[:, :half], sample[:, half:]))
    near = sample[rng.permutation(len(sample))[:4096]]
    turn = sample[rng.integers(len(sample), size=len(near))] + 1e-6 * rng.standard_normal(near.shape)
    turn -= (turn * near).sum(1)[:, None] * near
    turn /= np.maximum(np.linalg.norm(turn, axis=1), 1e-12)[:, None]
    moved = similarity * near + np.sqrt(1 - similarity**2) * turn
    needed = np.zeros(len(near))
    for words, part in ((first, slice(None, half)), (second, slice(half, None))):
        _, borders = _crossings(near[:, part], words)
        needed += borders[np.arange(len(near)), _distances(moved[:, part], words).argmin(axis=1)] ** 2
    return Grid(first, second, float(np.sqrt(np.quantile(needed, recall))))


def visited_cells(points: np.ndarray, grid: Grid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Own cell of each point, and (point, cell) for every cell within the radius."""
    half = points.shape[1] // 2
    own1, border1 = _crossings(points[:, :half], grid.first)
    own2, border2 = _crossings(points[:, half:], grid.second)
    order1, order2 = border1.argsort(axis=1, kind="stable"), border2.argsort(axis=1, kind="stable")
    near1, near2 = (np.take_along_axis(b, o, axis=1) ** 2 for b, o in ((border1, order1), (border2, order2)))
    width = len(grid.second)
    who, cells = [], []
    for step in range(len(grid.first)):
        left = grid.radius**2 - near1[:, step]
        alive = np.flatnonzero(left >= 0)
        if not len(alive):
            break
        point, rank = np.nonzero(near2[alive] <= left[alive, None])
        point = alive[point]
        who.append(point)
        cells.append(order1[point, step] * width + order2[point, rank])
    return own1 * width + own2, np.concatenate(who), np.concatenate(cells)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Binary float32 vectors of equal length as rows of length 1 in double precision."""
    rows = np.frombuffer(b"".join(column.to_pylist()), "<f4").astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1)[:, None]
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """group_key, vector_key, copies, vector: each distinct vector of a label once, as float32 bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, "<f4").tobytes() for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(packed, pa.binary())], [*batch.schema.names[:3], "vector"]
            )

    return (
        rows.groupBy("group_key", "vector_key", "embedding")
        .agg(F.count("*").alias("copies"))
        .select("group_key", "vector_key", "copies", "embedding")
        .mapInArrow(pack, "group_key long, vector_key long, copies long, vector binary")
    )


def _visits(vectors: DataFrame, grids: dict[int, Grid], payload: bool) -> DataFrame:
    """A row for each vector as resident of its cell, and one for each cell it visits.

    Of two cells that see each other only the lower-numbered one's vectors visit,
    so that a pair meets once.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) // 4 for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                for begin in range(0, len(rows := np.flatnonzero(sizes == size)), 1024):
                    part = batch.take(pa.array(rows[begin : begin + 1024]))
                    own, who, cells = visited_cells(unit_vectors(part.column("vector")), grids[int(size)])
                    later = cells >= own[who]
                    who, cells = who[later], cells[later]
                    everyone = np.arange(len(own))
                    index = np.concatenate([everyone, who])
                    taken = part.take(pa.array(index))
                    visitor = np.repeat([False, True], [len(own), len(who)])
                    home = np.concatenate([np.ones(len(own), bool), cells == own[who]])
                    vector = taken.column("vector") if payload else pa.nulls(len(index), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [taken.column("group_key"), pa.array(np.concatenate([own, cells])), pa.array(visitor), pa.array(home)]
                        + [taken.column("vector_key"), taken.column("copies"), vector],
                        ["group_key", "cell", "visitor", "home", "vector_key", "copies", "vector"],
                    )

    return vectors.mapInArrow(visit, VISITS)


def _meet(similarity: float):
    """Compare the visitors of one block with its residents."""

    def meet(table: pa.Table) -> pa.Table:
        visitor = table.column("visitor").to_numpy(zero_copy_only=False)
        v, r = table.filter(pa.array(visitor)), table.filter(pa.array(~visitor))
        keys = np.concatenate([r.column("vector_key").to_numpy(), v.column("vector_key").to_numpy()])
        copies = np.concatenate([r.column("copies").to_numpy(), v.column("copies").to_numpy()])
        links, forest = np.zeros(len(keys), np.int64), np.arange(len(keys))
        if len(v) and len(r):
            residents = unit_vectors(r.column("vector").combine_chunks())
            visitors = unit_vectors(v.column("vector").combine_chunks())
            close = residents @ visitors.T >= similarity
            home = v.column("home").to_numpy(zero_copy_only=False)
            close[:, home] &= keys[: len(r), None] < keys[len(r) :][None, home]
            links = np.concatenate([close @ copies[len(r) :], copies[: len(r)] @ close])
            left, right = np.nonzero(close)
            forest = spanning_forest(left, right + len(r), len(keys))
        found = links > 0
        return pa.table({"a": keys[found], "b": keys[forest[found]], "links": links[found]})

    return meet


def _blocks(of: Column) -> Column:
    return F.ceil(F.count_if(of) / BLOCK).cast("int")


def _block_of(blocks: str) -> Column:
    return F.array(F.pmod("vector_key", F.col(blocks)).cast("int"))


def link_embeddings(embeddings: DataFrame, similarity: float = 0.93, recall: float = 0.99) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``similarity``.

    Returns one row per row of ``embeddings`` (vec_id, embedding, label): vec_id,
    n_links (other rows linked directly), component_id (smallest vec_id that links
    lead to) and kept (whether that is the row itself).  No pair below
    ``similarity`` links; of pairs right at it about ``recall`` are met, and more of
    closer ones.

    A null label, and a vector that is null, zero, or holds a null, infinite or
    NaN, links with nothing.  Vectors of different lengths do not link.  Repeated
    rows link with each other.  Further columns are ignored; an empty table gives
    no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    single = F.col("embedding").cast("array<float>")
    rows = embeddings.select(
        "vec_id",
        single.alias("embedding"),
        F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("group_key"),
        F.when(usable, F.xxhash64("label", single)).alias("vector_key"),
    )
    vectors = stored(distinct_vectors(rows.where("vector_key is not null")), "distinct_vectors")
    sizes = {r[0]: r[1] for r in vectors.groupBy(F.octet_length("vector").alias("bytes")).count().collect()}
    grids = {}
    for bytes_, count in sizes.items():
        sample = vectors.where(F.octet_length("vector") == bytes_).select("vector").orderBy("vector_key").limit(SAMPLE)
        points = unit_vectors(pa.array([r[0] for r in sample.collect()], pa.binary()))
        grids[bytes_ // 4] = fit_grid(points, count, similarity, recall)

    cell = ["group_key", "cell"]
    visitor = F.col("visitor")
    crowds = stored(
        _visits(vectors, grids, payload=False)
        .groupBy(*cell)
        .agg(_blocks(~visitor).alias("resident_blocks"), _blocks(visitor).alias("visitor_blocks"))
        .where("resident_blocks > 0 and visitor_blocks > 0"),
        "cell_sizes",
    )
    # A resident is in one row of blocks and a visitor in one column; they meet in one block.
    row = F.when(visitor, F.sequence(F.lit(0), F.col("resident_blocks") - 1))
    column = F.when(~visitor, F.sequence(F.lit(0), F.col("visitor_blocks") - 1))
    blocks = (
        _visits(vectors, grids, payload=True)
        .join(crowds, cell)
        .withColumn("row", F.explode(row.otherwise(_block_of("resident_blocks"))))
        .withColumn("column", F.explode(column.otherwise(_block_of("visitor_blocks"))))
    )
    met = stored(
        blocks.groupBy(*cell, "row", "column").applyInArrow(_meet(similarity), "a long, b long, links long"), "vector_links"
    )
    links = met.groupBy("a").agg(F.sum("links").alias("links"))
    groups = stored(connected_components(met.select("a", "b")), "components")
    known = (
        rows.where("vector_key is not null")
        .groupBy("vector_key")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .join(links.withColumnRenamed("a", "vector_key"), "vector_key", "left")
        .join(groups.withColumnRenamed("node", "vector_key"), "vector_key", "left")
        .withColumn("component", F.coalesce("component", "vector_key"))
    )
    known = stored(known, "linked_vectors")
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    known = stored(known.join(smallest, "component").select("vector_key", linked, "component_id"), "linked_vectors")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "vector_key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
