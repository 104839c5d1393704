"""Near-matching names against plain edit distances, and tables stored by match against their sources."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import pytest

from matchlytics.operators import enrich
from matchlytics.operators.spelling import near_matches
from matchlytics.plans import aligned
from matchlytics.sources.tables import load_tables


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def plain(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text.strip(" "))


def test_near_matches_equal_edit_distances(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abAéÉ😀 ", k=rng.randrange(5))) for _ in range(400)] + ["x" * 300, "x" * 299 + "y", None]
    rows = [(("team", "venue")[i % 2], text) for i, text in enumerate(texts)]
    counts, expected = Counter(row for row in rows if row[1] is not None), set()
    for (kind, a), n in counts.items():
        for (other, b), m in counts.items():
            if kind == other and a.encode() < b.encode() and (far := distance(plain(a), plain(b))) <= 1:
                expected.add((kind, a, b, far, n, m))
    found = [tuple(r) for r in near_matches(spark.createDataFrame(rows, "kind string, text string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.fixture(scope="module")
def by_match(spark, sf0001, tmp_path_factory):
    database = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path_factory.mktemp('by_match')}'")
    tables = enrich.enrich(load_tables(spark, sf0001), as_of="2024-01-01")
    both = {"ball_by_ball": tables.ball_by_ball, "player_match": tables.player_match}
    for parts in (5, 5, 8):  # the second publish replaces the first
        aligned.publish_by_match(spark, both, database, parts)
    return tables, database


def test_each_match_lies_in_one_part(spark, by_match):
    tables, database = by_match
    names = {"ball_by_ball": "deliveries", "player_match": "appearances"}
    balls, players = (Counter(r.match_id for r in df.select("match_id").collect()) for df in (tables.ball_by_ball, tables.player_match))
    for parts in (5, 8):
        found = aligned.match_parts(spark, names, database, parts).collect()
        assert {r.match_id: (r.deliveries, r.appearances) for r in found} == {m: (balls[m], players[m]) for m in balls | players}
        assert len(found) == len(balls | players) and {r.part for r in found} <= set(range(parts))


def test_large_parts_are_written_by_several_tasks(spark, tmp_path):
    database = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    rows = spark.range(3000).selectExpr("id % 300 AS match_id", "id AS ball")
    aligned.publish_by_match(spark, {"balls": rows}, database, parts=3, rows_per_file=100)
    stored = spark.table(aligned.aligned_table(database, "balls", 3))
    files = Counter(r[0] for r in stored.select("_metadata.file_name").collect())
    assert len(files) > 20 and max(files.values()) < 300
    found = aligned.match_parts(spark, {"balls": "n"}, database, 3).collect()
    assert sorted((r.match_id, r.n) for r in found) == [(m, 10) for m in range(300)]
    aligned.publish_by_match(spark, {"balls": rows}, database, parts=3)
    assert sorted(found) == sorted(aligned.match_parts(spark, {"balls": "n"}, database, 3).collect())
