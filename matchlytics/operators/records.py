"""Innings records: best partnerships per wicket, bowling spells and chase progress.

Like the other delivery reports these count each delivery once (copies share
the delivery grain) and include extras in team runs.  Every window is
partitioned by an innings, or by a bowler within an innings, so its size is
bounded by the length of an innings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.columns import (
    count_true,
    distinct_deliveries,
    legal_delivery,
    nz,
    runs_conceded,
    safe_ratio,
    total_runs_with_extras,
)
from matchlytics.operators.innings import batting_partnerships

# ------------------------------------------------------------ partnerships

HIGHEST_PARTNERSHIPS_BY_WICKET_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, striker, non_striker, runs_scored,
         extra_runs, wides, noballs, player_out
  FROM ball_by_ball
),
n AS (
  SELECT *,
         CAST(1 + coalesce(count(player_out) OVER (
           PARTITION BY match_id, innings_no ORDER BY over_id, ball_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS partnership_no,
         max(season) OVER (PARTITION BY match_id, innings_no) AS innings_season
  FROM d
),
p AS (
  SELECT match_id, innings_no, partnership_no, max(innings_season) AS season,
         CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) AS runs,
         least(arg_min(striker, over_id * 100000 + ball_id), arg_min(non_striker, over_id * 100000 + ball_id))
           AS batter_low,
         greatest(arg_min(striker, over_id * 100000 + ball_id), arg_min(non_striker, over_id * 100000 + ball_id))
           AS batter_high
  FROM n GROUP BY match_id, innings_no, partnership_no
)
SELECT season, partnership_no, runs, match_id, innings_no, batter_low, batter_high FROM (
  SELECT *, rank() OVER (PARTITION BY season, partnership_no ORDER BY runs DESC) AS r FROM p
) WHERE r = 1
"""


def highest_partnerships_by_wicket(ball_by_ball: DataFrame) -> DataFrame:
    """The highest partnership for each wicket number in each season; ties are all kept.

    The season of a partnership is its innings' season.  The best row per
    (season, wicket) is a rank-1 cut, planned as a partial top-1 per task
    below the shuffle.
    """
    innings = Window.partitionBy("match_id", "innings_no")
    stands = batting_partnerships(ball_by_ball, with_season=True).withColumn("season", F.max("season").over(innings))
    w = Window.partitionBy("season", "partnership_no").orderBy(F.desc("runs"))
    return (
        stands.withColumn("_r", F.rank().over(w))
        .where(F.col("_r") == 1)
        .select("season", "partnership_no", "runs", "match_id", "innings_no", "batter_low", "batter_high")
    )


# ----------------------------------------------------------------- spells

BOWLER_SPELLS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, bowler, runs_scored, wides, noballs, bowler_wicket
  FROM ball_by_ball
),
o AS (
  SELECT match_id, innings_no, bowler, over_id,
         count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS balls,
         CAST(sum(coalesce(runs_scored, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) AS BIGINT) AS runs,
         count(*) FILTER (WHERE bowler_wicket) AS wickets
  FROM d GROUP BY match_id, innings_no, bowler, over_id
),
s AS (
  SELECT *,
         CAST(sum(CASE WHEN prev IS NULL OR over_id - prev > 2 THEN 1 ELSE 0 END)
           OVER (PARTITION BY match_id, innings_no, bowler ORDER BY over_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS spell_no
  FROM (SELECT *, lag(over_id) OVER (PARTITION BY match_id, innings_no, bowler ORDER BY over_id) AS prev FROM o)
)
SELECT match_id, innings_no, bowler, spell_no, min(over_id) AS first_over, max(over_id) AS last_over,
       count(*) AS overs, CAST(sum(balls) AS BIGINT) AS balls, CAST(sum(runs) AS BIGINT) AS runs_conceded,
       CAST(sum(wickets) AS BIGINT) AS wickets,
       CASE WHEN sum(balls) <> 0 THEN 6.0 * sum(runs) / sum(balls) END AS economy
FROM s GROUP BY match_id, innings_no, bowler, spell_no
"""


def bowler_spells(ball_by_ball: DataFrame, max_gap: int = 2) -> DataFrame:
    """Each bowler's spells in an innings: runs of overs at most ``max_gap`` apart (one end).

    Per spell: first and last over, overs bowled, legal balls, runs conceded
    (off the bat, wides, no-balls), wickets and economy.
    """
    d = distinct_deliveries(
        ball_by_ball, ["bowler", "runs_scored", "wides", "noballs", "bowler_wicket"]
    )
    overs = d.groupBy("match_id", "innings_no", "bowler", "over_id").agg(
        F.count_if(legal_delivery()).alias("balls"),
        F.sum(runs_conceded()).alias("runs"),
        count_true("bowler_wicket").alias("wickets"),
    )
    by_bowler = Window.partitionBy("match_id", "innings_no", "bowler").orderBy("over_id")
    gap = F.col("over_id") - F.lag("over_id").over(by_bowler)
    starts = overs.withColumn("_start", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0))
    numbered = starts.withColumn(
        "spell_no",
        F.sum("_start")
        .over(by_bowler.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int"),
    )
    return (
        numbered.groupBy("match_id", "innings_no", "bowler", "spell_no")
        .agg(
            F.min("over_id").alias("first_over"),
            F.max("over_id").alias("last_over"),
            F.count(F.lit(1)).alias("overs"),
            F.sum("balls").alias("balls"),
            F.sum("runs").alias("runs_conceded"),
            F.sum("wickets").alias("wickets"),
        )
        .withColumn("economy", safe_ratio("runs_conceded", "balls", 6.0))
    )


# ------------------------------------------------------------------ chases

CHASE_PROGRESS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, runs_scored, extra_runs, wides, noballs, player_out
  FROM ball_by_ball WHERE innings_no IN (1, 2)
),
t AS (
  SELECT match_id, CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) + 1 AS target
  FROM d WHERE innings_no = 1 GROUP BY match_id
),
o AS (
  SELECT match_id, over_id,
         sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS runs,
         count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS balls,
         count(player_out) AS wickets
  FROM d WHERE innings_no = 2 GROUP BY match_id, over_id
),
c AS (
  SELECT match_id, over_id,
         CAST(sum(runs) OVER w AS BIGINT) AS runs_so_far,
         CAST(sum(wickets) OVER w AS BIGINT) AS wickets_so_far,
         CAST(sum(balls) OVER w AS BIGINT) AS balls_so_far
  FROM o
  WINDOW w AS (PARTITION BY match_id ORDER BY over_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT c.match_id, c.over_id, t.target, c.runs_so_far, c.wickets_so_far,
       t.target - c.runs_so_far AS runs_needed,
       greatest(120 - c.balls_so_far, 0) AS balls_left,
       CASE WHEN greatest(120 - c.balls_so_far, 0) > 0
            THEN 6.0 * (t.target - c.runs_so_far) / greatest(120 - c.balls_so_far, 0) END AS required_rate
FROM c JOIN t ON c.match_id = t.match_id
"""


def chase_progress(ball_by_ball: DataFrame, balls_per_innings: int = 120) -> DataFrame:
    """After each over of every second innings: target, score, wickets, runs needed, balls left, rate.

    The target is the first-innings total (with extras) plus one; matches
    without a first innings are left out.  ``required_rate`` is runs needed
    per six balls, NULL once no balls are left.
    """
    rows = ball_by_ball.where(F.col("innings_no").isin(1, 2))
    d = distinct_deliveries(rows, ["runs_scored", "extra_runs", "wides", "noballs", "player_out"])
    targets = (
        d.where(F.col("innings_no") == 1)
        .groupBy("match_id")
        .agg((F.sum(total_runs_with_extras()) + 1).alias("target"))
    )
    overs = (
        d.where(F.col("innings_no") == 2)
        .groupBy("match_id", "over_id")
        .agg(
            F.sum(total_runs_with_extras()).alias("runs"),
            F.count_if(legal_delivery()).alias("balls"),
            F.count("player_out").alias("wickets"),
        )
    )
    w = Window.partitionBy("match_id").orderBy("over_id").rowsBetween(Window.unboundedPreceding, 0)
    progress = overs.select(
        "match_id",
        "over_id",
        F.sum("runs").over(w).alias("runs_so_far"),
        F.sum("wickets").over(w).alias("wickets_so_far"),
        F.sum("balls").over(w).alias("balls_so_far"),
    )
    balls_left = F.greatest(F.lit(balls_per_innings) - F.col("balls_so_far"), F.lit(0))
    needed = F.col("target") - F.col("runs_so_far")
    return progress.join(targets, "match_id").select(
        "match_id",
        "over_id",
        "target",
        "runs_so_far",
        "wickets_so_far",
        needed.alias("runs_needed"),
        balls_left.alias("balls_left"),
        F.when(balls_left > 0, 6.0 * needed / balls_left).alias("required_rate"),
    )


# -------------------------------------------------------------- milestones

BATTING_MILESTONES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, striker, runs_scored, wides
  FROM ball_by_ball
),
s AS (
  SELECT match_id, innings_no, striker,
         CAST(sum(coalesce(runs_scored, 0)) OVER w AS BIGINT) AS score,
         CAST(count(*) FILTER (WHERE coalesce(wides, 0) = 0) OVER w AS BIGINT) AS balls
  FROM d
  WINDOW w AS (PARTITION BY match_id, innings_no, striker ORDER BY over_id, ball_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT s.match_id, s.innings_no, s.striker, CAST(m.milestone AS INTEGER) AS milestone,
       min(s.balls) AS balls, (SELECT max(score) FROM s f WHERE f.match_id = s.match_id
         AND f.innings_no = s.innings_no AND f.striker = s.striker) AS final_score
FROM s JOIN (SELECT unnest(range(50, 1001, 50)) AS milestone) m ON s.score >= m.milestone
GROUP BY ALL
"""


def batting_milestones(ball_by_ball: DataFrame, step: int = 50) -> DataFrame:
    """Every multiple of ``step`` runs that a batter reached in an innings, with the balls it took.

    A ball that takes the score past several milestones gives a row for each.  Wides don't
    count as balls faced; a NULL wides flag does.  Copies of a delivery count once.
    """
    d = distinct_deliveries(ball_by_ball, ["striker", "runs_scored", "wides"])
    batter = Window.partitionBy("match_id", "innings_no", "striker")
    so_far = batter.orderBy("over_id", "ball_id").rowsBetween(Window.unboundedPreceding, 0)
    runs = nz("runs_scored").cast("long")
    scored = d.withColumn("score", F.sum(runs).over(so_far)).select(
        "match_id",
        "innings_no",
        "striker",
        F.expr(f"score div {step}").alias("reached"),
        (F.col("score") - runs).alias("before"),
        F.count_if(nz("wides") == 0).over(so_far).alias("balls"),
        F.sum(runs).over(batter).alias("final_score"),
    )
    passed = scored.withColumn("first", F.expr(f"before div {step}") + 1).where(F.col("first") <= F.col("reached"))
    return passed.select(
        "match_id",
        "innings_no",
        "striker",
        F.explode(F.expr(f"sequence(int(first * {step}), int(reached * {step}), {step})")).alias("milestone"),
        "balls",
        "final_score",
    )
