"""End-to-end batch jobs: publish the enriched league tables, or report on them in-session.

``publish_enriched_tables`` reads the five source tables, enriches them,
writes each as a Parquet folder, publishes it as a managed table (replacing
rows, keeping earlier columns) and as a create-once external table, runs the
eight reports over the managed tables and writes their results.  The
enrichment is computed once per table: the managed and external copies are
filled from the Parquet folder just written, which also cuts the lineage.
The five tables are published concurrently, as are the report writes, so
small tables do not wait behind the fact table.  Every step is idempotent,
so a run stopped part way is finished by running the job again, in the same
session or a new one.  Parquet folders and managed tables that already hold
the right rows are kept, so a rerun writes only what is missing or wrong.

``session_reports`` enriches the tables lazily, exposes them to SQL under
their source names and plans the seven session reports; nothing is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.operators.enrich import DERIVED_COLUMNS, enrich
from matchlytics.plans.publish import (
    create_external_once,
    folder_holds,
    publish_managed,
    refresh_table,
    run_concurrently,
    table_holds,
    write_parquet,
)
from matchlytics.plans.report_sql import PUBLISHED_REPORTS, SESSION_REPORTS, run_reports
from matchlytics.schemas import SOURCE_SCHEMAS
from matchlytics.sources.tables import Tables, load_tables

SOURCE_NAMES = list(SOURCE_SCHEMAS)


def parquet_folder(out_root: str, name: str) -> str:
    return f"{out_root}/parquet/{name}"


def managed_table(database: str, name: str) -> str:
    return f"{database}.live_{name}"


def external_table(database: str, name: str) -> str:
    return f"{database}.external_{name}"


def external_location(out_root: str, name: str) -> str:
    return f"{out_root}/external/{name}"


def ensure_database(spark: SparkSession, database: str, out_root: str) -> None:
    """Create ``database`` for the managed tables unless the catalog already has it.

    A new database gets a fresh folder under ``out_root``.  Spark refuses to
    create a managed table over a non-empty folder, so a catalog that has
    forgotten an earlier run (a new session on an in-memory catalog) must
    not meet that run's table folders; a catalog that remembers keeps its
    database, and its tables are overwritten in place.
    """
    location = f"{out_root}/managed/{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def publish_table(
    spark: SparkSession,
    name: str,
    enriched: DataFrame,
    out_root: str,
    database: str,
    partition_by: list[str] | None = None,
) -> None:
    """Write one enriched table to its three sinks (Parquet and managed copies optionally partitioned).

    Copies that an earlier run left with exactly these rows stay as they are.  Comparing them
    moves far less data than enriching and writing the deliveries again.
    """
    folder, managed = parquet_folder(out_root, name), managed_table(database, name)
    derived = {c: keys for c, keys in DERIVED_COLUMNS.items() if c in enriched.columns}
    if partition_by or not folder_holds(spark, folder, enriched, derived):
        write_parquet(enriched, folder, partition_by=partition_by)
    rows = spark.read.parquet(folder)
    if not table_holds(spark, managed, rows):
        publish_managed(spark, rows, managed, partition_by=partition_by)
    stored = spark.sql(f"SELECT * FROM parquet.`{folder}`")
    create_external_once(spark, external_table(database, name), external_location(out_root, name), stored)
    refresh_table(spark, external_table(database, name))


def published_counts(spark: SparkSession, out_root: str, database: str) -> DataFrame:
    """One row per published object: ``kind``, ``table_name`` and ``row_count``."""
    sources = []
    for name in SOURCE_NAMES:
        sources.append(("parquet", name, spark.read.parquet(parquet_folder(out_root, name))))
        sources.append(("managed", name, spark.table(managed_table(database, name))))
        sources.append(("external", name, spark.table(external_table(database, name))))
    counts = [
        df.agg(
            F.lit(kind).alias("kind"),
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for kind, name, df in sources
    ]
    return reduce(DataFrame.unionAll, counts)


def publish_enriched_tables(
    spark: SparkSession,
    base: str,
    out_root: str,
    database: str = "league",
    as_of: dt.date | str | None = None,
    tables: Tables | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Enrich and publish the five tables, run the eight reports, and return the published counts.

    ``partition_by`` maps a table name to the columns its Parquet folder and
    managed table are partitioned by, e.g. ``{"ball_by_ball": ["season"]}``.
    """
    enriched = enrich(tables or load_tables(spark, base), as_of=as_of)
    ensure_database(spark, database, out_root)
    layout = partition_by or {}
    run_concurrently(
        lambda item: publish_table(spark, item[0], item[1], out_root, database, layout.get(item[0])),
        list(enriched.as_dict().items()),
    )
    published_table_reports(spark, out_root, database)
    return published_counts(spark, out_root, database)


# What :func:`published_table_reports` sums for each report, to tell one run from another.
REPORT_MEASURES = {
    "season_batting_by_position": "total_runs",
    "powerplay_bowling_economy": "total_wickets",
    "toss_impact_by_match": "int(match_outcome = 'Won')",
    "batting_in_wins": "innings_played",
    "venue_scores": "highest_score",
    "dismissal_frequency": "frequency",
    "team_toss_performance": "wins_after_toss",
    "match_scorecard": "total_runs",
}


def published_table_reports(spark: SparkSession, out_root: str, database: str) -> DataFrame:
    """Run the eight reports over the managed tables of an earlier publish and save each as a Parquet folder.

    The tables are only read.  Returns ``report``, ``row_count`` and ``measure_total`` of what was saved.
    """
    names = {name: managed_table(database, name) for name in SOURCE_NAMES}
    reports = run_reports(spark, PUBLISHED_REPORTS, names)
    run_concurrently(
        lambda item: write_parquet(item[1], f"{out_root}/reports/{item[0]}"), list(reports.items())
    )
    totals = [
        spark.read.schema(df.schema).parquet(f"{out_root}/reports/{name}").agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(F.expr(REPORT_MEASURES[name])).cast("long"), F.lit(0)).alias("measure_total"),
        )
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionAll, totals)


def session_reports(
    spark: SparkSession, base: str, as_of: dt.date | str | None = None, tables: Tables | None = None
) -> dict[str, DataFrame]:
    """Register the enriched tables as temp views under their source names and run the seven reports.

    Every report runs to its end without writing anything, so a fault in any of
    them shows here; the returned frames read them again.
    """
    enriched = enrich(tables or load_tables(spark, base), as_of=as_of)
    for name, df in enriched.as_dict().items():
        df.createOrReplaceTempView(name)
    reports = run_reports(spark, SESSION_REPORTS, {name: name for name in SOURCE_NAMES})
    run_concurrently(lambda df: df.write.format("noop").mode("overwrite").save(), list(reports.values()))
    return reports


def deduplicated_publish(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Write each source table with exact repeated rows removed; report rows in and out per table.

    Few rows are copies, so rows are dealt out before they are compared.  Comparing them where they are read
    as well would hold nearly all rows of a large file in memory, or spill them, and remove next to nothing.
    """
    tables = load_tables(spark, base)
    summaries = []
    for name, df in tables.as_dict().items():
        folder = f"{out_root}/distinct/{name}"
        write_parquet(df.repartition(*df.columns).dropDuplicates(), folder)
        rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows_out"))
        summaries.append(
            rows_in.select(F.lit(name).alias("table_name"), "rows_in", rows_out.scalar().alias("rows_out"))
        )
    return reduce(DataFrame.unionAll, summaries)


PUBLISHED_COUNTS_SQL = """
WITH c AS (
  SELECT 'ball_by_ball' AS table_name, count(*) AS row_count FROM ball_by_ball
    WHERE wides = 0 AND noballs = 0
  UNION ALL SELECT 'matches', count(*) FROM matches
  UNION ALL SELECT 'player', count(*) FROM player
  UNION ALL SELECT 'player_match', count(*) FROM player_match
  UNION ALL SELECT 'team', count(*) FROM team
)
SELECT k.kind, c.table_name, c.row_count
FROM c CROSS JOIN (VALUES ('parquet'), ('managed'), ('external')) AS k(kind)
"""

DEDUPLICATED_PUBLISH_SQL = """
SELECT 'ball_by_ball' AS table_name, (SELECT count(*) FROM ball_by_ball) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ball_by_ball)) AS rows_out
UNION ALL SELECT 'matches', (SELECT count(*) FROM matches),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM matches))
UNION ALL SELECT 'player', (SELECT count(*) FROM player),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM player))
UNION ALL SELECT 'player_match', (SELECT count(*) FROM player_match),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM player_match))
UNION ALL SELECT 'team', (SELECT count(*) FROM team), (SELECT count(*) FROM (SELECT DISTINCT * FROM team))
"""
