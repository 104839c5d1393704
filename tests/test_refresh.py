"""Snapshots, season refreshes and loads of new match files, on rows made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchlytics.operators.enrich import enrich_ball_by_ball
from matchlytics.plans import refresh, snapshots
from matchlytics.schemas import BALL_BY_BALL, MATCHES
from matchlytics.sources.tables import read_table


def stopping(df):
    """The same rows, but the write ends part way."""
    wrong = F.when(F.col("a") > 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("a"))
    return df.repartition(4).withColumn("a", wrong)


def test_readers_see_whole_publishes_only(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(LookupError):
        snapshots.read_snapshot(spark, root)
    old = {"x": spark.range(10).toDF("a"), "y": spark.range(20).toDF("a")}
    new = {"x": spark.range(100).toDF("a"), "y": spark.range(200).toDF("a")}

    def counts(tables):
        return {name: df.count() for name, df in tables.items()}

    first = snapshots.publish_snapshot(spark, old, root)
    reader = snapshots.read_snapshot(spark, root)
    for broken in ("x", "y"):
        with pytest.raises(Exception, match="stopped"):
            snapshots.publish_snapshot(spark, new | {broken: stopping(new[broken])}, root)
        assert snapshots.current_version(spark, root) == first
        assert counts(snapshots.read_snapshot(spark, root)) == {"x": 10, "y": 20}
    second = snapshots.publish_snapshot(spark, new, root)
    assert counts(snapshots.read_snapshot(spark, root)) == {"x": 100, "y": 200}
    assert counts(reader) == counts(snapshots.read_snapshot(spark, root, first)) == {"x": 10, "y": 20}
    assert snapshots.create_views(spark, root, "seen_") == second
    assert spark.sql("SELECT count(*) FROM seen_x JOIN seen_y USING (a)").first()[0] == 100
    assert [os.path.basename(folder) for folder in snapshots.superseded(spark, root)] == [first]


def test_numbers_order_publishes_past_nine(spark, tmp_path):
    for n in range(11):
        version = snapshots.publish_snapshot(spark, {"x": spark.range(n)}, str(tmp_path))
    assert snapshots.current_version(spark, str(tmp_path)) == version


# ---------------------------------------------------------------- one season


def ball(match, innings, over, number, season, runs, **other):
    row = dict(match_id=match, innings_no=innings, over_id=over, ball_id=number, season=season, runs_scored=runs, wides=0, noballs=0)
    return tuple((row | other).get(name) for name in BALL_BY_BALL.names)


def files(folder) -> dict[str, tuple]:
    found = {}
    for path, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                status = os.stat(os.path.join(path, name))
                found[os.path.relpath(os.path.join(path, name), folder)] = (status.st_mtime_ns, status.st_size)
    return found


def test_other_seasons_are_not_shuffled(spark):
    deliveries = spark.createDataFrame([ball(1, 1, 1, 1, 2016, 1), ball(2, 1, 1, 1, 2017, 1)], BALL_BY_BALL)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        rows = refresh.season_deliveries(deliveries, 2017)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "SortMergeJoin [match_id" in plan
        assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_refresh_touches_one_season_only(spark, tmp_path):
    folder = str(tmp_path / "deliveries")
    rows = [ball(m, i, o, b, season, b) for m, season in ((1, 2016), (2, 2017), (3, None)) for i in (1, 2) for o in (1, 2) for b in (1, 2)]
    rows.append(ball(2, 1, 1, 3, None, 4))  # a ball of 2017 without its season still counts in the running total
    deliveries = spark.createDataFrame(rows, BALL_BY_BALL)
    refresh.publish_by_season(deliveries.where("season is null or season < 2017 or innings_no = 1 or match_id = 3"), folder)
    before = files(folder)

    def rows_of(df):
        return sorted(map(str, df.select(*sorted(df.columns)).collect()))

    assert refresh.refresh_season(spark, deliveries, folder)
    after = files(folder)
    assert {n: s for n, s in after.items() if "season=2017" not in n} == {n: s for n, s in before.items() if "season=2017" not in n}
    assert rows_of(spark.read.parquet(folder)) == rows_of(enrich_ball_by_ball(deliveries))
    assert not refresh.refresh_season(spark, deliveries, folder) and files(folder) == after

    withdrawn = deliveries.where("season is null or season <> 2016")
    assert refresh.refresh_season(spark, withdrawn, folder, 2016)
    assert rows_of(spark.read.parquet(folder)) == rows_of(enrich_ball_by_ball(withdrawn))
    assert not refresh.refresh_season(spark, deliveries.where("false"), folder)


# ------------------------------------------------------------ new raw files

HEADER = ",".join(MATCHES.names)


def match_line(match_id, winner="Alpha", margin=" 7") -> str:
    return f'1,{match_id},Alpha,Beta,4/18/2012,2012,"North, End",NULL,X,Alpha,{winner},bat,runs,Result,A B,{margin},3'


def test_new_matches_are_added_once(spark, tmp_path):
    table, rejects = str(tmp_path / "matches"), str(tmp_path / "rejects")
    known = [tuple({"match_sk": 9, "match_id": 10}.get(name) for name in MATCHES.names)] * 2
    spark.createDataFrame(known, MATCHES).write.parquet(table)
    texts = [
        HEADER,
        match_line(10),  # known already
        match_line(11) + "\r",
        match_line(11),  # the same match again
        match_line(11, winner="NULL"),  # the same id, another row
        match_line(12, winner=""),
        match_line(12, winner="NULL"),  # both read as no winner
        match_line("x7"),
        match_line(13) + ",one more",
        "too,short",
        "",
    ]
    lines = spark.createDataFrame([("f.csv", n, text) for n, text in enumerate(texts, 1)], "file_name string, line_no long, line string")

    def state():
        read = spark.read.schema(MATCHES).parquet(table)
        found = sorted((r.match_id, r.match_winner or "", r.win_margin or 0, r.venue_name or "") for r in read.collect())
        return found, sorted((r.line_no, r.reason) for r in spark.read.parquet(rejects).collect())

    refresh.load_new_matches(spark, lines, table, rejects)
    expected = [(10, "", 0, "")] * 2 + [(11, "", 7, "North, End"), (11, "Alpha", 7, "North, End"), (12, "", 7, "North, End")]
    reasons = [(8, "no usable match_id"), (9, "18 fields instead of 17"), (10, "2 fields instead of 17")]
    assert state() == (expected, reasons)
    refresh.load_new_matches(spark, lines, table, rejects)
    assert state() == (expected, reasons)
    refresh.load_new_matches(spark, lines.where("false"), table, rejects)
    assert state() == (expected, reasons)


def test_load_keeps_the_published_rows_of_the_odd_tables(spark, odd, tmp_path):
    table = str(tmp_path / "matches")
    matches, lines = read_table(spark, odd, "matches"), read_table(spark, odd, "match_csv_lines")
    matches.write.parquet(table)
    loaded = refresh.load_new_matches(spark, lines, table, str(tmp_path / "rejects"))
    added = loaded.exceptAll(matches)
    assert loaded.count() == matches.count() + added.count() and added.count() == added.distinct().count() > 0
    assert added.join(matches, "match_id", "left_semi").count() == 0
