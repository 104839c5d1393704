"""Ordered blocks: split long per-key sequences across tasks.

A window partitioned by one key puts all of that key's rows into one task, so
a key holding a large share of the data stalls the job.  Range partitioning
by (key, order columns) instead cuts every key's ordered sequence into
consecutive blocks of bounded size, and a hot key simply spans several
blocks.  The block number is materialised with ``checkpoint()`` (in the
session's shared checkpoint folder), so every later use sees the same
blocks even if a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.session import ensure_rdd_checkpoint_dir

BLOCK = "_block"


def ordered_blocks(
    df: DataFrame, key: str, order: list[Column], blocks: int | None = None
) -> DataFrame:
    """``df`` plus ``_block``: rows of each key in order, cut into consecutive numbered blocks.

    For one key, every row of block ``b`` comes before every row of block
    ``b + 1`` in ``order``.  ``blocks`` defaults to the session's shuffle
    partition count.
    """
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *order)
    return ranged.withColumn(BLOCK, F.spark_partition_id()).checkpoint()
