"""Ball-order analytics within an innings: progression, partnerships, fall of wickets.

Each innings is ordered by ``over_id`` then ``ball_id``; after copies of a
delivery collapse, that order is total within an innings.  The windows are
partitioned by ``(match_id, innings_no)``, whose size is bounded by the
length of an innings however much the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.columns import distinct_deliveries, legal_delivery, total_runs_with_extras

INNINGS = ["match_id", "innings_no"]


def _in_order(frame_start: int | None = None) -> Window:
    start = Window.unboundedPreceding if frame_start is None else frame_start
    return (
        Window.partitionBy(*INNINGS)
        .orderBy("over_id", "ball_id")
        .rowsBetween(start, Window.currentRow)
    )


OVER_BY_OVER_PROGRESSION_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, runs_scored, extra_runs, player_out
  FROM ball_by_ball
),
o AS (
  SELECT match_id, innings_no, over_id,
         CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) AS over_runs,
         count(player_out) AS over_wickets
  FROM d GROUP BY match_id, innings_no, over_id
)
SELECT *,
       CAST(sum(over_runs) OVER w AS BIGINT) AS cumulative_runs,
       CAST(sum(over_wickets) OVER w AS BIGINT) AS cumulative_wickets
FROM o
WINDOW w AS (PARTITION BY match_id, innings_no ORDER BY over_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def over_by_over_progression(ball_by_ball: DataFrame) -> DataFrame:
    """Runs (with extras) and wickets per over of every innings, with running totals."""
    d = distinct_deliveries(ball_by_ball, ["runs_scored", "extra_runs", "player_out"])
    overs = d.groupBy(*INNINGS, "over_id").agg(
        F.sum(total_runs_with_extras()).alias("over_runs"),
        F.count("player_out").alias("over_wickets"),
    )
    w = (
        Window.partitionBy(*INNINGS)
        .orderBy("over_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return overs.withColumns(
        {
            "cumulative_runs": F.sum("over_runs").over(w),
            "cumulative_wickets": F.sum("over_wickets").over(w),
        }
    )


FALL_OF_WICKETS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, runs_scored, extra_runs, player_out
  FROM ball_by_ball
),
c AS (
  SELECT *,
         CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) OVER w AS BIGINT) AS score,
         CAST(count(player_out) OVER w AS INTEGER) AS wicket_no
  FROM d
  WINDOW w AS (PARTITION BY match_id, innings_no ORDER BY over_id, ball_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT match_id, innings_no, wicket_no, player_out, over_id, ball_id, score
FROM c WHERE player_out IS NOT NULL
"""


def fall_of_wickets(ball_by_ball: DataFrame) -> DataFrame:
    """The innings score (with extras) and position at each dismissal, numbered from 1."""
    d = distinct_deliveries(ball_by_ball, ["runs_scored", "extra_runs", "player_out"])
    w = _in_order()
    return (
        d.select(
            *INNINGS,
            F.count("player_out").over(w).cast("int").alias("wicket_no"),
            "player_out",
            "over_id",
            "ball_id",
            F.sum(total_runs_with_extras()).over(w).alias("score"),
        )
        .where(F.col("player_out").isNotNull())
    )


BATTING_PARTNERSHIPS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, striker, non_striker, runs_scored, extra_runs,
         wides, noballs, player_out
  FROM ball_by_ball
),
n AS (
  SELECT *,
         CAST(1 + coalesce(count(player_out) OVER (
           PARTITION BY match_id, innings_no ORDER BY over_id, ball_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS partnership_no
  FROM d
)
SELECT match_id, innings_no, partnership_no,
       CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) AS runs,
       count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS balls,
       least(arg_min(striker, over_id * 100000 + ball_id), arg_min(non_striker, over_id * 100000 + ball_id))
         AS batter_low,
       greatest(arg_min(striker, over_id * 100000 + ball_id), arg_min(non_striker, over_id * 100000 + ball_id))
         AS batter_high,
       count(player_out) = 0 AS unbroken
FROM n GROUP BY match_id, innings_no, partnership_no
"""


def batting_partnerships(ball_by_ball: DataFrame, with_season: bool = False) -> DataFrame:
    """Runs (with extras) and legal balls of each partnership between consecutive dismissals.

    A delivery with a ``player_out`` closes its partnership; deliveries after
    the last dismissal form a final ``unbroken`` one.  The pair is the
    striker and non-striker of the partnership's first delivery.  ``with_season``
    adds the latest ``season`` among the partnership's deliveries.
    """
    season = ["season"] if with_season else []
    d = distinct_deliveries(
        ball_by_ball,
        ["striker", "non_striker", "runs_scored", "extra_runs", "wides", "noballs", "player_out", *season],
    )
    before = _in_order().rowsBetween(Window.unboundedPreceding, -1)
    numbered = d.withColumn(
        "partnership_no", (F.lit(1) + F.coalesce(F.count("player_out").over(before), F.lit(0))).cast("int")
    )
    # One number that orders the deliveries of an innings keeps this a hash aggregate.
    place = F.coalesce("over_id", F.lit(-1)).cast("bigint") * 2**32 + F.coalesce("ball_id", F.lit(-1))
    striker, non_striker = F.min_by("striker", place), F.min_by("non_striker", place)
    return (
        numbered.groupBy(*INNINGS, "partnership_no")
        .agg(
            F.sum(total_runs_with_extras()).alias("runs"),
            F.count_if(legal_delivery()).alias("balls"),
            striker.alias("_striker"),
            non_striker.alias("_non_striker"),
            F.count("player_out").alias("_outs"),
            *(F.max(c).alias(c) for c in season),
        )
        .select(
            *INNINGS,
            "partnership_no",
            "runs",
            "balls",
            F.least("_striker", "_non_striker").alias("batter_low"),
            F.greatest("_striker", "_non_striker").alias("batter_high"),
            (F.col("_outs") == 0).alias("unbroken"),
            *season,
        )
    )
