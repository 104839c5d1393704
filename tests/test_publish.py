"""Parquet, managed and external sinks: replacement, schema merge, create-once and refresh."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from matchlytics.operators.enrich import enrich, enrich_match
from matchlytics.plans import league as L
from matchlytics.plans.publish import (
    create_external_once,
    data_file_count,
    publish_managed,
    refresh_table,
    write_parquet,
)
from matchlytics.sources.tables import load_tables, read_table


@pytest.fixture()
def database(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/managed'")
    return name


def test_write_parquet_replaces_contents_in_so_many_files(spark, sf001, tmp_path):
    folder = str(tmp_path / "matches")
    matches = read_table(spark, sf001, "matches")
    write_parquet(matches, folder)
    write_parquet(matches.limit(5), folder, files=1)
    assert data_file_count(spark, folder) == 1 and spark.read.parquet(folder).count() == 5


def test_managed_overwrite_replaces_every_partition(spark, database):
    table = f"{database}.parts"
    first = spark.createDataFrame([(1, 2016), (2, 2017)], "id int, season int")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        publish_managed(spark, first, table, partition_by=["season"])
        publish_managed(spark, first.where("season = 2017"), table, partition_by=["season"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [tuple(r) for r in spark.table(table).collect()] == [(2, 2017)]


def test_session_reports_run_all_seven(spark, sf0001, monkeypatch):
    ran = []
    concurrently = L.run_concurrently
    monkeypatch.setattr(L, "run_concurrently", lambda step, items: (ran.extend(items), concurrently(step, items)))
    reports = L.session_reports(spark, sf0001, as_of="2024-01-01")
    assert len(reports) == 7 and ran == list(reports.values())


def test_managed_overwrite_keeps_old_columns_as_null(spark, sf001, database):
    table = f"{database}.m"
    matches = read_table(spark, sf001, "matches")
    publish_managed(spark, matches, table)
    publish_managed(spark, enrich_match(matches).drop("country_id"), table)
    out = spark.table(table)
    assert out.columns == matches.columns + [
        "year", "month", "dayofmonth", "win_margin_category", "toss_match_winner",
    ]
    assert out.count() == matches.count()
    assert out.where(F.col("country_id").isNotNull()).count() == 0


def test_managed_overwrite_rejects_type_conflicts(spark, sf001, database):
    table = f"{database}.m"
    matches = read_table(spark, sf001, "matches")
    publish_managed(spark, matches, table)
    with pytest.raises(TypeError):
        publish_managed(spark, matches.withColumn("win_margin", F.col("win_margin").cast("string")), table)
    assert spark.table(table).schema == matches.schema
    assert spark.table(table).count() == matches.count()


def test_external_table_is_created_once_and_never_overwritten(spark, sf001, database, tmp_path):
    table, location = f"{database}.e", str(tmp_path / "ext")
    team = read_table(spark, sf001, "team")
    other = read_table(spark, sf001, "player").select(
        F.col("player_sk").cast("int").alias("team_sk"),
        F.col("player_id").cast("int").alias("team_id"),
        F.col("player_name").alias("team_name"),
    )
    assert create_external_once(spark, table, location, team) == "created"
    assert create_external_once(spark, table, location, other) == "exists"
    spark.sql(f"DROP TABLE {table}")
    assert create_external_once(spark, table, location, other) == "registered"
    assert sorted(map(tuple, spark.table(table).collect())) == sorted(map(tuple, team.collect()))


def test_external_rows_appear_whole_after_a_stop(spark, sf001, database, tmp_path):
    team = read_table(spark, sf001, "team")
    location = tmp_path / "stopped"
    location.mkdir()
    # One run stopped while it wrote, another after writing and before all files had moved up.
    (location / "_staged-unfinished").mkdir()
    (location / "_staged-unfinished" / "part-0.parquet").write_bytes(b"half a file")
    team.repartition(3, "team_id").write.parquet(str(location / "_staged-finished"))
    first = sorted(p for p in os.listdir(location / "_staged-finished") if p.startswith("part-"))[0]
    os.rename(location / "_staged-finished" / first, location / first)
    assert create_external_once(spark, f"{database}.stopped", str(location), team.limit(0)) == "registered"
    assert sorted(map(tuple, spark.table(f"{database}.stopped").collect())) == sorted(map(tuple, team.collect()))


def test_external_table_fills_an_empty_location(spark, sf001, database, tmp_path):
    team = read_table(spark, sf001, "team")
    location = tmp_path / "empty"
    location.mkdir()
    assert create_external_once(spark, f"{database}.empty", str(location), team) == "created"
    assert spark.table(f"{database}.empty").count() == team.count()


def test_refresh_sees_files_added_by_path(spark, sf001, database, tmp_path):
    table, location = f"{database}.r", str(tmp_path / "ext")
    matches = read_table(spark, sf001, "matches")
    create_external_once(spark, table, location, matches.where("season_year <= 2012"))
    before = spark.table(table).count()
    matches.where("season_year > 2012").write.mode("append").parquet(location)
    refresh_table(spark, table)
    assert before < spark.table(table).count() == matches.count()


def test_publish_twice_converges(spark, sf0001, tmp_path):
    database = f"league_{uuid.uuid4().hex[:10]}"
    first = sorted(map(tuple, L.publish_enriched_tables(spark, sf0001, str(tmp_path), database, "2024-01-01").collect()))
    second = sorted(map(tuple, L.publish_enriched_tables(spark, sf0001, str(tmp_path), database, "2024-01-01").collect()))
    assert first == second
    legal = read_table(spark, sf0001, "ball_by_ball").where("wides = 0 AND noballs = 0").count()
    assert {r[2] for r in first if r[1] == "ball_by_ball"} == {legal}
    assert len(first) == 15


def test_rerun_keeps_what_is_already_right(spark, sf0001, tmp_path):
    database, folder = f"league_{uuid.uuid4().hex[:10]}", tmp_path / "parquet" / "ball_by_ball"
    enriched = enrich(load_tables(spark, sf0001), as_of="2024-01-01").ball_by_ball
    L.ensure_database(spark, database, str(tmp_path))

    def publish(df):
        L.publish_table(spark, "ball_by_ball", df, str(tmp_path), database)
        managed = spark.table(L.managed_table(database, "ball_by_ball"))
        assert sorted(map(str, managed.collect())) == sorted(map(str, df.collect()))
        return sorted(os.listdir(folder)), sorted(managed.inputFiles())

    first = publish(enriched)
    assert publish(enriched) == first
    # A wrong total alone, a repeated row and a broken file are all mended.
    wrong = enriched.withColumn("running_total_runs", F.col("running_total_runs") + 1)
    for df in (wrong, enriched, enriched.unionAll(enriched.limit(1)), enriched):
        last, first = first, publish(df)
        assert not set(last[0]) & set(first[0]) - {"_SUCCESS", "._SUCCESS.crc"} and not set(last[1]) & set(first[1])
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            (folder / name).write_bytes(b"half a file")  # made up for this test
    publish(enriched)


def test_deduplicated_publish_removes_exact_copies(spark, sf001, tmp_path):
    out = {r.table_name: (r.rows_in, r.rows_out) for r in L.deduplicated_publish(spark, sf001, str(tmp_path)).collect()}
    b = read_table(spark, sf001, "ball_by_ball")
    assert out["ball_by_ball"] == (b.count(), b.select("match_id", "innings_no", "over_id", "ball_id").distinct().count())
    m = read_table(spark, sf001, "matches")
    assert out["matches"] == (m.count(), m.select("match_sk").distinct().count())


def test_rows_are_dealt_out_before_copies_are_sought(spark, sf0001, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(L, "write_parquet", lambda df, folder: (written.append(df), write_parquet(df, folder)))
    L.deduplicated_publish(spark, sf0001, str(tmp_path))
    for df in written:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_session_reports_equal_reports_over_published_tables(spark, sf0001, tmp_path):
    from matchlytics.plans.report_sql import SESSION_REPORTS, run_reports

    database = f"league_{uuid.uuid4().hex[:10]}"
    L.publish_enriched_tables(spark, sf0001, str(tmp_path), database, "2024-01-01").collect()
    published = run_reports(
        spark, SESSION_REPORTS, {name: L.managed_table(database, name) for name in L.SOURCE_NAMES}
    )
    in_session = L.session_reports(spark, sf0001, as_of="2024-01-01")
    for key, df in in_session.items():
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, published[key].collect()), key=repr)


def test_partitioned_publish_prunes_by_season(spark, sf0001, tmp_path):
    database = f"league_{uuid.uuid4().hex[:10]}"
    counts = L.publish_enriched_tables(
        spark, sf0001, str(tmp_path), database, "2024-01-01", partition_by={"ball_by_ball": ["season"]}
    ).collect()
    legal = read_table(spark, sf0001, "ball_by_ball").where("wides = 0 AND noballs = 0").count()
    assert {r.row_count for r in counts if r.table_name == "ball_by_ball"} == {legal}
    assert any(p.startswith("season=") for p in os.listdir(tmp_path / "parquet" / "ball_by_ball"))
    managed = spark.table(L.managed_table(database, "ball_by_ball")).where("season = 2010")
    plan = managed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan


def test_rerun_with_a_catalog_that_forgot_everything(spark, sf0001, tmp_path):
    # A second database name over the same output stands for a new session on an
    # in-memory catalog: no table of the first run is known, but all its files remain.
    first = L.publish_enriched_tables(spark, sf0001, str(tmp_path), f"a_{uuid.uuid4().hex[:8]}", "2024-01-01")
    first_rows = sorted(map(tuple, first.collect()))
    second = L.publish_enriched_tables(spark, sf0001, str(tmp_path), f"b_{uuid.uuid4().hex[:8]}", "2024-01-01")
    assert first_rows == sorted(map(tuple, second.collect()))
