"""Bring published tables up to date without publishing them again.

* :func:`refresh_season` replaces one season of the published deliveries while its
  matches go on.  The other seasons' files are not touched.
* :func:`load_new_matches` adds the matches of newly received raw files to the published match
  table, each once, and keeps the lines it can't use with the reason.

Both can be run again, after success or after a stop, and end with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlytics.operators.enrich import DERIVED_COLUMNS, enrich_ball_by_ball
from matchlytics.plans.publish import has_data_files, same_rows
from matchlytics.schemas import MATCHES
from matchlytics.sources.csv_files import convert_cells, parse_lines

# ---------------------------------------------------------------- one season


def publish_by_season(ball_by_ball: DataFrame, folder: str) -> None:
    """Write the enriched deliveries into one folder per season, replacing all of them."""
    writer = enrich_ball_by_ball(ball_by_ball).write.mode("overwrite").partitionBy("season")
    writer.option("partitionOverwriteMode", "static").parquet(folder)


def season_deliveries(ball_by_ball: DataFrame, season: int) -> DataFrame:
    """The enriched deliveries of one season.

    Running totals need whole innings, so all deliveries of the season's matches are
    enriched, including any that carry another season or none.  The ids of one season's
    matches are few, so they go to every task and no other season's deliveries are moved.
    """
    matches = ball_by_ball.where(F.col("season") == season).select("match_id").distinct()
    whole = ball_by_ball.join(F.broadcast(matches), "match_id", "left_semi").select(*ball_by_ball.columns)
    return enrich_ball_by_ball(whole).where(F.col("season") == season)


def refresh_season(spark: SparkSession, ball_by_ball: DataFrame, folder: str, season: int | None = None) -> bool:
    """Replace one season (the latest by default) in ``folder``, as :func:`publish_by_season` wrote it.

    Returns whether anything was replaced.  A season whose stored rows are already right
    keeps its files.  New files are written beside the old ones and change places with them at the end; readers of
    that season may miss it for that moment (see :mod:`matchlytics.plans.snapshots` where they must not).
    """
    if season is None:
        season = ball_by_ball.agg(F.max("season")).first()[0]
        if season is None:
            return False
    rows = season_deliveries(ball_by_ball, season)
    stored = spark.read.schema(rows.schema).parquet(folder).where(F.col("season") == season).select(*rows.columns)
    if same_rows(rows, stored, DERIVED_COLUMNS):
        return False
    if not rows.isEmpty():
        writer = rows.write.mode("overwrite").partitionBy("season")
        writer.option("partitionOverwriteMode", "dynamic").parquet(folder)
    else:  # every delivery was withdrawn: no rows would leave the old ones in place
        rows.drop("season").write.mode("overwrite").parquet(f"{folder.rstrip('/')}/season={season}")
    return True


# ------------------------------------------------------------ new raw files


def rejected_lines(lines: DataFrame, schema: StructType = MATCHES, key: str = "match_id") -> DataFrame:
    """file_name, line_no, line and reason of the data lines that can't be loaded."""
    return _read(lines, schema, key).where("reason is not null").select("file_name", "line_no", "line", "reason")


def _read(lines: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Each data line with its typed cells in ``row``, and why it can't be used, if so."""
    texts = parse_lines(lines, schema)
    converted = convert_cells(texts, schema, lenient=True, keep=["file_name", "line_no", "line", "fields"])
    reason = F.when(F.col("fields") != len(schema), F.concat(F.col("fields").cast("string"), F.lit(f" fields instead of {len(schema)}")))
    return converted.withColumn("reason", reason.when(F.col(key).isNull(), F.lit(f"no usable {key}")))


def load_new_matches(spark: SparkSession, lines: DataFrame, table: str, rejects: str) -> DataFrame:
    """Add the matches of raw ``lines`` (file_name, line_no, line) to the Parquet folder ``table``; returns it.

    A match is added once, unless its id is already there; different new rows with the same id are all
    added.  Unusable lines are added to the folder ``rejects``, each once.

    All new rows of one match id are written by one task into one file.  If a run stops while files move into
    place, each id is there with all its rows or not at all, and the next run adds the rest.
    """
    read = _read(lines, MATCHES, "match_id")
    published = spark.read.schema(MATCHES).parquet(table)
    fresh = read.where("reason is null").select(*MATCHES.names).distinct()
    # Only ids that are in both tables matter, so the published table is never shuffled for a small load.
    known = published.select("match_id").join(fresh.select("match_id").distinct(), "match_id", "left_semi").distinct()
    added = fresh.join(known, "match_id", "left_anti").select(*MATCHES.names)
    added.repartition("match_id").write.mode("append").parquet(table)

    unusable = read.where("reason is not null").select("file_name", "line_no", "line", "reason").distinct()
    if has_data_files(spark, rejects):
        noted = spark.read.schema(unusable.schema).parquet(rejects)
        unusable = unusable.join(noted, unusable.columns, "left_anti")
    unusable.write.mode("append").parquet(rejects)
    return spark.read.schema(MATCHES).parquet(table)
