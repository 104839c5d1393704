"""Approximate summaries: distinct batters per venue, innings-total quantiles, frequent strikers.

Sketches run as ordinary aggregates, so they merge map-side like any other
partial aggregate and their memory per group is fixed by the accuracy
setting, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.columns import distinct_deliveries, total_runs_with_extras


def approx_distinct_batters_by_venue(
    ball_by_ball: DataFrame, matches: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimated number of distinct strikers per venue (HyperLogLog++).

    Deliveries first shrink to distinct (match, striker) pairs, the only
    information the estimate needs, before the inner join to matches.
    """
    pairs = ball_by_ball.select("match_id", "striker").distinct()
    venues = matches.select("match_id", "venue_name")
    return (
        pairs.join(venues, "match_id")
        .groupBy("venue_name")
        .agg(F.approx_count_distinct("striker", rsd=relative_error).alias("distinct_batters"))
    )


def approx_innings_total_quantiles(
    ball_by_ball: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentiles of innings totals per season.

    Totals include extras and count each delivery once; super overs are
    left out.  The rank error is at most ``1 / accuracy`` of a season's
    innings count.
    """
    rows = ball_by_ball.where(F.col("innings_no").isin(1, 2))
    d = distinct_deliveries(rows, ["season", "runs_scored", "extra_runs"])
    totals = d.groupBy("match_id", "innings_no").agg(
        F.max("season").alias("season"), F.sum(total_runs_with_extras()).alias("total")
    )
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        totals.groupBy("season")
        .agg(q.alias("_q"))
        .select(
            "season",
            *(F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])),
        )
    )


APPROX_FREQUENT_STRIKERS_SQL = """
WITH c AS (SELECT striker, count(*) AS n FROM ball_by_ball GROUP BY striker)
SELECT striker, n / (SELECT count(*) FROM ball_by_ball) AS share
FROM c WHERE n >= 0.01 * (SELECT count(*) FROM ball_by_ball)
"""


def approx_frequent_strikers(ball_by_ball: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Strikers who faced at least ``min_share`` of all deliveries, with their share.

    Counting per striker is exact here: it is a map-side partial aggregate
    whose size is the number of distinct strikers, far below the number of
    deliveries, so a frequency sketch would save nothing.  The total is a
    scalar subquery, evaluated once and inlined, not a join.
    """
    total = ball_by_ball.agg(F.count(F.lit(1))).scalar()
    counts = ball_by_ball.groupBy("striker").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(min_share) * total).select(
        "striker", (F.col("n") / total).alias("share")
    )
