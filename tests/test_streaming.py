"""Streaming views stopped part way and restarted on the same checkpoint lose and double nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlytics import jobs
from matchlytics.schemas import DELIVERY_GRAIN
from matchlytics.sources.tables import read_table
from matchlytics.streaming import live as S

PARTS = 4


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """The table in stored order, cut into PARTS single Parquet files (late rows land last)."""
    staging = tmp_path_factory.mktemp("staging")
    rows = read_table(spark, sf001, "ball_by_ball").withColumn("_pos", F.monotonically_increasing_id())
    ranked = rows.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("_pos")))
    files = []
    for i in range(PARTS):
        folder = staging / f"p{i}"
        ranked.where(F.col("_part") == i + 1).drop("_pos", "_part").coalesce(1).write.parquet(str(folder))
        files.append(glob.glob(str(folder / "part-*.parquet"))[0])
    return files


def _land(files, landing, which):
    os.makedirs(landing, exist_ok=True)
    for i in which:
        os.link(files[i], os.path.join(landing, f"deliveries-{i:03d}.parquet"))


def _two_runs(spark, files, landing, start):
    """Land half the files, run to the end, land the rest, run again on the same checkpoint."""
    _land(files, landing, range(PARTS // 2))
    S.run_until_caught_up(start(S.read_deliveries_stream(spark, landing, max_files_per_trigger=1)))
    _land(files, landing, range(PARTS // 2, PARTS))
    S.run_until_caught_up(start(S.read_deliveries_stream(spark, landing, max_files_per_trigger=1)))


def test_scoreboard_survives_restart(spark, sf001, parts, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _two_runs(spark, parts, str(tmp_path / "landing"),
              lambda s: S.start_changelog(S.innings_scoreboard(s), sink, ckpt))
    got = S.latest_by_key(spark, sink, ["match_id", "innings_no"])
    b = read_table(spark, sf001, "ball_by_ball").dropDuplicates(DELIVERY_GRAIN)
    want = b.groupBy("match_id", "innings_no").agg(
        F.sum(F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))).alias("runs"),
        F.count("player_out").alias("wickets"),
        F.count_if((F.col("wides") == 0) & (F.col("noballs") == 0)).alias("legal_balls"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_dedup_writes_each_key_once_across_restart(spark, sf001, parts, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _two_runs(spark, parts, str(tmp_path / "landing"),
              lambda s: S.start_append(S.distinct_deliveries_stream(s), sink, ckpt))
    out = spark.read.parquet(sink)
    keys = read_table(spark, sf001, "ball_by_ball").select(*DELIVERY_GRAIN).distinct().count()
    assert out.count() == keys
    assert out.select(*DELIVERY_GRAIN).distinct().count() == keys


@pytest.mark.parametrize("job, key", [
    (jobs.live_innings_scoreboard, None),
    (jobs.live_dismissal_counts, None),
    (jobs.live_delivery_dedup, DELIVERY_GRAIN),
])
def test_jobs_read_folders_like_files_and_resume(spark, sf0001, tmp_path, job, key):
    """A table of part files gives what a single file does, and a second run on the same root adds nothing."""
    folder = tmp_path / "base" / "ball_by_ball.parquet"
    read_table(spark, sf0001, "ball_by_ball").repartition(3).write.parquet(str(folder))

    def rows(df):
        return sorted(map(tuple, (df.select(*key) if key else df).collect()), key=repr)

    want = rows(job(spark, sf0001))
    root = str(tmp_path / "root")
    assert len(want) > 0
    assert rows(job(spark, str(folder.parent), root)) == want
    assert rows(job(spark, str(folder.parent), root)) == want


def test_views_over_an_empty_landing_folder_are_empty(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    board = S.innings_scoreboard(S.read_deliveries_stream(spark, str(landing)))
    S.run_until_caught_up(S.start_changelog(board, sink, ckpt))
    out = S.latest_by_key(spark, sink, ["match_id", "innings_no"], board.schema)
    assert out.count() == 0 and out.columns == ["match_id", "innings_no", "runs", "wickets", "legal_balls"]


def test_bounded_state_scoreboard_equals_batch_when_nothing_is_too_late(spark, sf001, parts, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _two_runs(spark, parts, str(tmp_path / "landing"),
              lambda s: S.start_changelog(S.innings_scoreboard(s, late_after="36500 days"), sink, ckpt))
    got = S.latest_by_key(spark, sink, ["match_id", "innings_no"])
    b = read_table(spark, sf001, "ball_by_ball").where(F.col("match_date").isNotNull())
    want = b.dropDuplicates(DELIVERY_GRAIN).groupBy("match_id", "innings_no").agg(
        F.sum(F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))).alias("runs"),
        F.count("player_out").alias("wickets"),
        F.count_if((F.col("wides") == 0) & (F.col("noballs") == 0)).alias("legal_balls"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_bounded_state_dedup_writes_each_key_once(spark, sf001, parts, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _two_runs(spark, parts, str(tmp_path / "landing"),
              lambda s: S.start_append(S.distinct_deliveries_stream(s, late_after="36500 days"), sink, ckpt))
    out = spark.read.parquet(sink)
    keys = out.select(*DELIVERY_GRAIN).distinct().count()
    assert out.count() == keys
