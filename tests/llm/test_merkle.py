"""The Merkle manifest against a plain recursive version, on small rows made up here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from matchlytics.llm import merkle

LEAVES = "doc_id long, source string, leaf string, found string, tree string, pos int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], slot: int, replaced: str) -> tuple[str, str, str]:
    """The top over ``nodes``, the top with ``replaced`` in ``slot``, and all siblings on the way."""
    siblings = ""
    while len(nodes) > 1:
        first = slot - slot % 16
        run = nodes[first : first + 16]
        siblings += "".join(run[: slot - first] + run[slot - first + 1 :])
        replaced = digest(*run[: slot - first], replaced, *run[slot - first + 1 :])
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        slot //= 16
    return nodes[0], replaced, siblings


def expected(rows) -> list[tuple]:
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        trees.setdefault(row[1], []).append(row)
    tops = [climb([r[2] for r in tree], 0, "")[0] for tree in trees.values()]
    found = []
    for place, tree in enumerate(trees.values()):
        for slot, (doc_id, source, leaf, changed, *_) in enumerate(tree):
            _, folded, inside = climb([r[2] for r in tree], slot, changed or leaf)
            root, folded, outside = climb(tops, place, folded)
            found.append((doc_id, source, leaf, tops[place], root, digest(inside + outside), folded, folded == root))
    return found


@pytest.mark.parametrize("height", [1, 3])
def test_every_proof_equals_the_plain_one(spark, height):
    sizes = {"big": 700, "": 17, None: 16, "one": 1, "Ünï": 33, "=": 2} | {f"s{i}": 1 for i in range(20)}
    rows = [
        (i, source, digest(str(source), str(i)), digest("new", str(i)) if i % 3 == 0 else None, "clash", 1)
        for source, size in sizes.items()
        for i in range(size)
    ]
    rows += [(None, "big", digest("null id"), None, None, None)] + [(5, "big", digest("twice"), None, None, None)] * 40
    found = merkle.audit(spark.createDataFrame(rows, LEAVES).repartition(5), height=height)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows), key=repr)


def test_siblings_lead_to_the_root(spark):
    rows = [(i, "ab"[i % 2], digest(str(i)), None, None, None) for i in range(90)]
    for row in merkle.audit(spark.createDataFrame(rows, LEAVES), proofs=True).collect():
        at = row.leaf
        for left, right in zip(row.left, row.right, strict=True):
            at = digest(left, at, right)
        assert at == row.root == row.folded_root and row.verified


def test_no_rows_and_a_lone_row(spark):
    assert merkle.audit(spark.createDataFrame([], LEAVES)).count() == 0
    (row,) = merkle.audit(spark.createDataFrame([(1, None, digest("x"), None, None, None)], LEAVES)).collect()
    assert (row.leaf, row.subroot, row.root, row.verified) == (digest("x"),) * 3 + (True,)
    assert row.proof_sha256 == digest()


def test_row_digest_tells_null_from_empty(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (None, "é")], "a long, b string")
    found = [r[0] for r in df.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest("1:1", "-"), digest("1:1", "0:"), digest("-", "2:é")]
