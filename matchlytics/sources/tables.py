"""Scans of the league's source tables.

Tables live under one base URI as ``<base>/<name>.parquet`` (a file or a folder
of part files); any URI that Spark's file system layer resolves works.  Reads
always apply the declared schema, so a file that drifted from it fails loudly
instead of silently changing column types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from matchlytics.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of source table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Parquet scan of one source table under its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Tables:
    """The five league tables, raw or enriched."""

    ball_by_ball: DataFrame
    matches: DataFrame
    player: DataFrame
    player_match: DataFrame
    team: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **frames: DataFrame) -> "Tables":
        return Tables(**{**self.as_dict(), **frames})


def load_tables(spark: SparkSession, base: str) -> Tables:
    """Lazily scan the five source tables under ``base``."""
    return Tables(**{name: read_table(spark, base, name) for name in SOURCE_SCHEMAS})
