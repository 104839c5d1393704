"""Tables stored by match, so that reports which combine them need not regroup the deliveries.

Deliveries and appearances are divided by match into the same number of parts (Spark calls them
buckets).  The catalog remembers the division.  Sums per match then run where the rows lie, and only their
results move.  The number of parts is in the tables' names, so another number makes new tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "match_id"


def aligned_table(database: str, name: str, parts: int) -> str:
    return f"{database}.{name}_by_match_{parts}"


def publish_by_match(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str, parts: int = 200, rows_per_file: int = 1_000_000
) -> None:
    """Replace the managed tables of ``tables`` in ``database``, each divided by match into ``parts`` parts.

    Choose ``parts`` so that a part of the largest table has some hundred megabytes.  A part with
    more than about ``rows_per_file`` rows gets several files, each written by a task of its own, as a task
    sorts its rows in memory.  All rows of a match are in one file.
    """
    for name, df in tables.items():
        table = aligned_table(database, name, parts)
        if not spark.catalog.tableExists(table):
            df.limit(0).write.format("parquet").bucketBy(parts, KEY).sortBy(KEY).saveAsTable(table)
        # Spark deals rows to tasks as it deals them to parts.  With a multiple of the parts, each task still has
        # rows of one part only, and writes one file.
        files_per_part = max(1, math.ceil(df.count() / (parts * rows_per_file)))
        df.repartition(parts * files_per_part, KEY).select(*spark.table(table).columns).write.insertInto(table, overwrite=True)


def match_parts(spark: SparkSession, names: Mapping[str, str], database: str, parts: int = 200) -> DataFrame:
    """match_id, part, and for each table name of ``names`` its rows of that match, under the given column name.

    The part is read off the files, so a match that were spread over several would give several rows.
    """
    part = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c", 1).cast("int").alias("part")
    counts = [
        spark.table(aligned_table(database, name, parts)).select(KEY, part).select(
            KEY, "part", *(F.lit(int(other == name)).alias(column) for other, column in names.items())
        )
        for name in names
    ]
    every = reduce(DataFrame.unionAll, counts)
    return every.groupBy(KEY, "part").agg(*(F.sum(column).cast("long").alias(column) for column in names.values()))
