"""Gapless numbers within groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.llm.storage import sent_if_small, stored

ROWS_PER_BLOCK = 50_000


def number_within(df: DataFrame, group: str, order: list[str], name: str = "rank", rows: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    ``order`` (an id first) only has to tell rows apart: rows are dealt into hash
    blocks of about ``rows`` rows, numbered inside their block, and shifted by the rows
    in the group's earlier blocks.  ``df`` is read twice, so pass a stored table.
    Rows equal in ``order`` take consecutive numbers in any order.  The rows are
    shuffled once, with all their columns.
    """
    blocks = max(1, df.count() // rows)
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(group, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_block").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
    )
    shifts = sent_if_small(stored(shifts, "block_shifts"))
    inside = Window.partitionBy(group, "_block").orderBy(*order)
    return (
        dealt.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_block", "_inside", "_group", "_of", "_before")
    )
