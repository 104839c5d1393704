"""PageRank over the dismissal network, as iterated DataFrame joins.

Each dismissed batter points to the bowler credited with the wicket, weighted
by how often it happened.  One iteration is a join of the edge list with the
current ranks and an aggregate per target; the node count enters as a scalar
subquery.  Lineage is cut with ``checkpoint()`` (into the session's shared
checkpoint folder) every few iterations, and convergence is tested there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.session import ensure_rdd_checkpoint_dir


def dismissal_edges(ball_by_ball: DataFrame) -> DataFrame:
    """Weighted edges ``src`` (dismissed batter) -> ``dst`` (bowler), every row counted."""
    rows = ball_by_ball.where(
        F.coalesce(F.col("bowler_wicket"), F.lit(False)) & F.col("player_out").isNotNull()
    )
    return rows.groupBy(F.col("player_out").alias("src"), F.col("bowler").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
    steps_per_checkpoint: int = 3,
    edges_per_partition: int = 1_000_000,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``src, dst, w`` (ranks sum to 1).

    Rank flows along out-edges in proportion to weight; nodes without
    out-edges spread their rank over all nodes; the teleport is uniform.

    With a uniform teleport and a uniform spread of dangling rank, the
    PageRank vector is proportional to the solution of ``y = 1/n + d P^T y``,
    which has no dangling term.  Iterating that form references the previous
    iterate once, so a few steps chain lazily into one job before the
    iterate is checkpointed; the result is normalised once at the end.  The
    iteration stops when the L1 change of the normalised ranks across one
    checkpoint interval is below ``tolerance``, and raises ``RuntimeError`` if
    that takes more than ``max_iterations`` steps.
    """
    ensure_rdd_checkpoint_dir(spark)
    edges = edges.checkpoint()
    parts = max(1, math.ceil(edges.count() / edges_per_partition))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "src")
        .checkpoint()
    )
    nodes = (
        edges.select(F.col("src").alias("id"))
        .union(edges.select(F.col("dst").alias("id")))
        .distinct()
        .repartition(parts, "id")
        .checkpoint()
    )
    n = nodes.agg(F.count(F.lit(1)).cast("double")).scalar()
    y = nodes.select("id", (F.lit(1.0) / n).alias("y"))

    def step(current: DataFrame) -> DataFrame:
        inflow = (
            transitions.join(current.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("y") * F.col("p")).alias("inflow"))
        )
        return nodes.join(inflow, "id", "left").select(
            "id",
            (F.lit(1.0) / n + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("y"),
        )

    def normalised(v: DataFrame) -> DataFrame:
        return v.select("id", (F.col("y") / v.agg(F.sum("y")).scalar()).alias("rank"))

    y = y.checkpoint()
    for _ in range(0, max_iterations, steps_per_checkpoint):
        updated = y
        for _ in range(steps_per_checkpoint):
            updated = step(updated)
        updated = updated.repartition(parts, "id").checkpoint()
        change = (
            normalised(updated)
            .join(normalised(y).withColumnRenamed("rank", "previous"), "id")
            .agg(F.sum(F.abs(F.col("rank") - F.col("previous"))))
            .first()[0]
        )
        y = updated
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change:g} after {max_iterations} steps")
    return normalised(y)


def dismissal_network_rank(spark: SparkSession, ball_by_ball: DataFrame) -> DataFrame:
    """PageRank of players on the batter -> dismissing bowler graph."""
    ranks = pagerank(spark, dismissal_edges(ball_by_ball))
    return ranks.select(F.col("id").alias("player_id"), "rank")
