"""A Merkle tree over a dataset: one digest for all of it, and a short proof for every document.

The documents of a source are the leaves of that source's tree, and the roots of all
sources are the leaves of the dataset's.  Each run of 16 neighbours has one parent, whose
digest hashes theirs in order.  A parent keeps a copy of its hash state from before each
child.  To see what a changed child does to the root, that state takes the new digest and
those to its right; what lies to its left is never hashed again.

Trees are cut into subtrees of at most 4,096 leaves.  One task builds or folds one subtree,
so a source of any size spans many tasks, and the roots of subtrees are the leaves of
the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from matchlytics.llm.storage import stored

RUN = 16  # children of one parent
HEIGHT = 3  # levels of one subtree: 16 ** 3 leaves
ROWS_PER_TASK = 1_000_000  # leaves sorted by one task
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_PATH = "`left` array<string>, `right` array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or ``-`` where it is null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class _Parent:
    """One run of siblings, with the hash state from before each of them."""

    def __init__(self, children: list[bytes]):
        self.children, self.states = children, []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self.left = [b"".join(children[:slot]) for slot in range(len(children))]
        self.right = [b"".join(children[slot + 1 :]) for slot in range(len(children))]

    def fold(self, slot: int, child: bytes) -> bytes:
        """The digest this parent would have with ``child`` in ``slot``."""
        state = self.states[slot].copy()
        state.update(child + self.right[slot])
        return state.hexdigest().encode()


def _subtree(digests: list[bytes], total: int, height: int) -> tuple[list[list[_Parent]], bytes]:
    """The parents of a subtree, level by level, and its top; ``total`` nodes are in the whole tree."""
    levels = []
    while total > 1 and len(levels) < height:
        levels.append([_Parent(digests[i : i + RUN]) for i in range(0, len(digests), RUN)])
        digests = [parent.digest for parent in levels[-1]]
        total = -(-total // RUN)
    return levels, digests[0]


def _digests(nodes: list[dict]) -> list[bytes]:
    return [node["digest"].encode() for node in nodes]


def _map(df: DataFrame, rows, schema: str) -> DataFrame:
    """Apply ``rows`` (a dict for each subtree -> dicts) in Arrow batches, subtree by subtree."""
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (subtree,) = batch.slice(i, 1).to_pylist()
                yield pa.RecordBatch.from_pylist(rows(subtree), schema=arrow)

    return df.mapInArrow(run, schema)


def _numbered(nodes: DataFrame) -> DataFrame:
    """``pos`` (0, 1, ... within each tree by id, then digest) and ``total`` for stored ``nodes``."""
    spark = nodes.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), nodes.count() // ROWS_PER_TASK)
    order = ["tree", "id", "digest", "_arrival"]  # the last one splits a run of equal rows
    ranged = nodes.withColumn("_arrival", F.monotonically_increasing_id()).repartitionByRange(parts, *order)
    placed = ranged.sortWithinPartitions(*order).drop("_arrival").withColumn("_row", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("_part", F.shiftright("_row", 33)), "merkle_order")
    sizes = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    tree = Window.partitionBy("tree")
    before = F.sum("_size").over(tree.orderBy("_part")) - F.col("_size")
    shifts = sizes.select(
        "tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_size").over(tree).alias("total")
    )
    return placed.join(shifts, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift"))


def _grow(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Subtrees of all trees, round by round from the leaves; the last round has one for each tree."""
    span, rounds = RUN**height, []
    top_of = F.udf(lambda digests, total: _subtree([d.encode() for d in digests], total, height)[1].decode(), "string")
    while True:
        node = F.struct("pos", "id", "digest", "found")
        subtrees = nodes.groupBy("tree", "total", F.expr(f"pos div {span}").alias("subtree")).agg(
            F.array_sort(F.collect_list(node)).alias("nodes")
        )
        subtrees = stored(subtrees.withColumn("top", top_of("nodes.digest", "total")), "merkle_subtrees")
        rounds.append(subtrees)
        nodes = subtrees.select(
            "tree",
            F.col("subtree").alias("pos"),
            F.ceil(F.col("total") / span).alias("total"),
            F.lit(None).cast("string").alias("id"),
            F.col("top").alias("digest"),
            F.lit(None).cast("string").alias("found"),
        )
        if (subtrees.agg(F.max("total")).first()[0] or 0) <= span:
            return rounds


def _paths(rounds: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """Siblings on the way from each subtree of the first round to the top, given those above each tree."""

    def below(subtree: dict) -> list[dict]:
        levels, _ = _subtree(_digests(subtree["nodes"]), subtree["total"], height)
        found = []
        for i, node in enumerate(subtree["nodes"]):
            left, right, at = [], [], i
            for level in levels:
                left.append(level[at // RUN].left[at % RUN].decode())
                right.append(level[at // RUN].right[at % RUN].decode())
                at //= RUN
            left, right = left + subtree["left"], right + subtree["right"]
            found.append({**subtree, **node, "subtree": node["pos"], "left": left, "right": right})
        return found

    for subtrees in reversed(rounds[1:]):
        schema = f"tree string, subtree long, subroot string, {_PATH}"
        paths = _map(subtrees.join(paths, ["tree", "subtree"]), below, schema)
    return paths


def audit(leaves: DataFrame, proofs: bool = False, height: int = HEIGHT) -> DataFrame:
    """Build the tree over ``leaves`` and fold what was found of each up to the root.

    ``leaves``: doc_id, source, leaf (the row's digest as recorded) and found (its digest
    now; null: unchanged).  Returns for each row doc_id, source, leaf, subroot, root,
    proof_sha256 (of all siblings on the way up), folded_root (the root if only this row
    had changed) and verified; with ``proofs`` also the siblings to the left and right,
    level by level.  Rows that repeat are leaves of their own.  A null doc_id or source
    comes first in its order.  No rows give no rows.  Other columns are ignored.
    """
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    source = F.col("source").cast("string")
    documents = leaves.select(
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"),  # keeps the order, with null first
        F.col("doc_id").alias("id"),
        F.col("leaf").alias("digest"),
        "found",
    )
    trees = _grow(_numbered(stored(documents, "merkle_leaves")), height)
    tops = trees[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("digest"), F.lit(None).cast("string").alias("found")
    )
    dataset = _grow(_numbered(stored(tops, "merkle_sources")), height)
    top = dataset[-1].select("top").first()
    root = top[0] if top else None

    nowhere = F.array().cast("array<string>")
    start = dataset[-1].select(
        "tree", "subtree", F.lit(None).cast("string").alias("subroot"), nowhere.alias("left"), nowhere.alias("right")
    )

    def fold(subtree: dict, siblings: bool) -> list[dict]:
        levels, _ = _subtree(_digests(subtree["nodes"]), subtree["total"], height)
        above = [(hashlib.sha256(a.encode()), b.encode()) for a, b in zip(subtree["left"], subtree["right"])]
        rest = "".join(a + b for a, b in zip(subtree["left"], subtree["right"])).encode()
        folded = []
        for i, node in enumerate(subtree["nodes"]):
            digest, at, proof = (node["found"] or node["digest"]).encode(), i, hashlib.sha256()
            left, right = [], []
            for level in levels:
                parent, slot = level[at // RUN], at % RUN
                proof.update(parent.left[slot] + parent.right[slot])
                digest = parent.fold(slot, digest)
                if siblings:
                    left.append(parent.left[slot].decode())
                    right.append(parent.right[slot].decode())
                at //= RUN
            for state, after in above:
                state = state.copy()
                state.update(digest + after)
                digest = state.hexdigest().encode()
            proof.update(rest)
            row = {**subtree, **node, "proof": proof.hexdigest(), "folded": digest.decode()}
            folded.append(row | ({"left": left + subtree["left"], "right": right + subtree["right"]} if siblings else {}))
        return folded

    def folded(subtrees: DataFrame, paths: DataFrame, id_type: str, siblings: bool) -> DataFrame:
        schema = f"tree string, id {id_type}, subroot string, digest string, proof string, folded string"
        joined = subtrees.join(paths, ["tree", "subtree"])
        return _map(joined, lambda subtree: fold(subtree, siblings), schema + (f", {_PATH}" if siblings else ""))

    sources = folded(dataset[0], _paths(dataset, start, height), "string", True)
    above = stored(
        sources.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("subtree"), F.col("digest").alias("subroot"), "left", "right"),
        "merkle_source_paths",
    )
    rows = folded(trees[0], _paths(trees, above, height), id_type, proofs)
    return rows.select(
        F.col("id").alias("doc_id"),
        F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source"),
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(root)).alias("verified"),
        *(["left", "right"] if proofs else []),
    )
