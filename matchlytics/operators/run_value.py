"""What each ball was worth: runs scored against what the state of the innings led one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.columns import distinct_deliveries, total_runs_with_extras

PLAYER_RUN_VALUE_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, striker, bowler,
         coalesce(runs_scored, 0) + coalesce(extra_runs, 0) AS runs, player_out
  FROM ball_by_ball
),
s AS (
  SELECT *, count(player_out) OVER w - count(player_out) OVER (PARTITION BY match_id, innings_no
              ORDER BY over_id, ball_id ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS wickets,
         sum(runs) OVER (PARTITION BY match_id, innings_no ORDER BY over_id, ball_id
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rest
  FROM d WINDOW w AS (PARTITION BY match_id, innings_no ORDER BY over_id, ball_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
e AS (SELECT innings_no, over_id, wickets, avg(rest) AS expected FROM s GROUP BY ALL),
v AS (
  SELECT s.striker, s.bowler,
         s.runs + coalesce(lead(e.expected) OVER (PARTITION BY s.match_id, s.innings_no
                                                  ORDER BY s.over_id, s.ball_id), 0) - e.expected AS value
  FROM s JOIN e USING (innings_no, over_id, wickets)
),
p AS (
  SELECT striker AS player_id, value AS bat, 0.0 AS bowl, 1 AS batted, 0 AS bowled FROM v
  UNION ALL SELECT bowler, 0.0, -value, 0, 1 FROM v
)
SELECT player_id, sum(bat) AS batting_value, sum(bowl) AS bowling_value,
       CAST(sum(batted) AS BIGINT) AS balls_batted, CAST(sum(bowled) AS BIGINT) AS balls_bowled
FROM p GROUP BY player_id
"""

SITUATION = ["innings_no", "over_id", "wickets"]


def _situations(ball_by_ball: DataFrame) -> DataFrame:
    """One row per delivery: its situation, its runs, and the runs from it to the end of its innings."""
    d = distinct_deliveries(ball_by_ball, ["striker", "bowler", "runs_scored", "extra_runs", "player_out"])
    innings = Window.partitionBy("match_id", "innings_no")
    in_order = innings.orderBy("over_id", "ball_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    runs = total_runs_with_extras().cast("long")
    situations = d.select(
        "match_id",
        "innings_no",
        "over_id",
        "ball_id",
        "striker",
        "bowler",
        runs.alias("runs"),
        F.count("player_out").over(before).alias("wickets"),
        (F.sum(runs).over(innings) - F.coalesce(F.sum(runs).over(before), F.lit(0))).alias("rest"),
    )
    return situations.withColumn("next_over", F.lead("over_id").over(in_order)).withColumn(
        "next_wickets", F.lead("wickets").over(in_order)
    )


def expected_runs(ball_by_ball: DataFrame) -> DataFrame:
    """Mean runs to the end of the innings from each situation: innings, over and wickets down."""
    return _situations(ball_by_ball).groupBy(*SITUATION).agg(F.avg("rest").alias("expected"))


def player_run_value(ball_by_ball: DataFrame) -> DataFrame:
    """Runs that each player added with the bat and saved with the ball, beyond expectation.

    A delivery is worth its runs, plus what is expected after it (nothing at the end of an
    innings), minus what was expected before it.  The striker gains that and the bowler loses it, so
    all values sum to 0.  Copies of a delivery count once, and NULL runs as 0.

    Only sums leave the deliveries: they are summed per player and pair of situations, and there are at most
    a few hundred situations, before the expectations are joined.
    """
    balls = _situations(ball_by_ball)
    expected = balls.groupBy(*SITUATION).agg(F.avg("rest").alias("expected"))
    roles = F.inline(
        F.array(
            F.struct(F.col("striker").alias("player_id"), F.lit(True).alias("batting")),
            F.struct(F.col("bowler").alias("player_id"), F.lit(False).alias("batting")),
        )
    )
    steps = (
        balls.select(*SITUATION, "next_over", "next_wickets", "runs", roles)
        .groupBy("player_id", "batting", *SITUATION, "next_over", "next_wickets")
        .agg(F.sum("runs").alias("runs"), F.count("*").alias("balls"))
    )
    following = expected.select(
        "innings_no",
        F.col("over_id").alias("next_over"),
        F.col("wickets").alias("next_wickets"),
        F.col("expected").alias("then_expected"),
    )
    change = F.coalesce("then_expected", F.lit(0.0)) - F.col("expected")
    valued = (
        steps.join(expected, SITUATION)
        .join(following, ["innings_no", "next_over", "next_wickets"], "left")
        .withColumn("value", F.col("runs") + F.col("balls") * change)
    )

    def total(name: str, batting: bool):
        return F.sum(F.when(F.col("batting") == batting, F.col(name)).otherwise(0))

    return valued.groupBy("player_id").agg(
        total("value", True).cast("double").alias("batting_value"),
        (F.lit(0.0) - total("value", False)).cast("double").alias("bowling_value"),
        total("balls", True).alias("balls_batted"),
        total("balls", False).alias("balls_bowled"),
    )
