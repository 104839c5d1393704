"""Player records built from deliveries: careers, seasons, matchups and phases.

These reports count each delivery once: rows equal on the delivery grain
(``match_id, innings_no, over_id, ball_id``) are copies and collapse first
(:func:`matchlytics.functions.columns.distinct_deliveries`).  Distinct counts
of matches are computed in two steps, per (key, match) and then per key, so
no aggregate needs an expanded copy of its input, and ``match_id`` in the
first key keeps a heavily used batter or bowler from skewing the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.blocks import BLOCK, ordered_blocks
from matchlytics.functions.columns import (
    count_true,
    distinct_deliveries,
    legal_delivery,
    nz,
    runs_conceded,
    safe_ratio,
    total_runs_with_extras,
)
from matchlytics.operators.enrich import batting_style_of


def _faced() -> Column:
    """A ball faced by the striker: anything but a wide (NULL wides counts)."""
    return F.coalesce(F.col("wides") == 0, F.lit(True))


# -------------------------------------------------------------------- careers

PLAYER_CAREER_BATTING_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, striker, runs_scored, wides, player_out
  FROM ball_by_ball
),
bat AS (
  SELECT striker AS player_id,
         CAST(sum(coalesce(runs_scored, 0)) AS BIGINT) AS runs,
         count(*) FILTER (WHERE coalesce(wides = 0, true)) AS balls_faced,
         count(*) FILTER (WHERE runs_scored = 4) AS fours,
         count(*) FILTER (WHERE runs_scored = 6) AS sixes,
         count(DISTINCT match_id) AS matches
  FROM d GROUP BY striker
),
outs AS (SELECT player_out, count(*) AS n FROM d WHERE player_out IS NOT NULL GROUP BY player_out)
SELECT bat.player_id, runs, balls_faced, coalesce(outs.n, 0) AS dismissals, fours, sixes,
       CASE WHEN balls_faced <> 0 THEN 100.0 * runs / balls_faced END AS strike_rate, matches
FROM bat LEFT JOIN outs ON outs.player_out = bat.player_id
"""


def player_career_batting(ball_by_ball: DataFrame) -> DataFrame:
    """Career batting per striker id: runs, balls faced, dismissals, boundaries, strike rate, matches.

    A dismissal is any delivery whose ``player_out`` is the player, whoever
    was on strike; balls faced exclude wides only.
    """
    d = distinct_deliveries(
        ball_by_ball, ["striker", "runs_scored", "wides", "player_out"]
    )
    measures = ["runs", "balls_faced", "fours", "sixes"]
    summed = d.groupBy("match_id", "striker", "player_out").agg(
        F.sum(nz("runs_scored")).alias("runs"),
        F.count_if(_faced()).alias("balls_faced"),
        F.count_if(F.col("runs_scored") == 4).alias("fours"),
        F.count_if(F.col("runs_scored") == 6).alias("sixes"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    # Each sum counts for the striker and, as dismissals, for whoever was out.
    none = F.lit(0).cast("bigint")
    on_strike = F.struct(
        F.col("striker").alias("player_id"), *measures, none.alias("dismissals"), F.lit(True).alias("batted")
    )
    out = F.struct(
        F.col("player_out").alias("player_id"),
        *(none.alias(c) for c in measures),
        F.col("deliveries").alias("dismissals"),
        F.lit(False).alias("batted"),
    )
    roles = F.when(F.col("player_out").isNull(), F.array(on_strike)).otherwise(F.array(on_strike, out))
    per_match = (
        summed.select("match_id", F.inline(roles))
        .groupBy("player_id", "match_id")
        .agg(*(F.sum(c).alias(c) for c in [*measures, "dismissals"]), F.max("batted").alias("batted"))
    )
    return (
        per_match.groupBy("player_id")
        .agg(*(F.sum(c).alias(c) for c in [*measures, "dismissals"]), F.count_if("batted").alias("matches"))
        .where("matches > 0")
        .select(
            "player_id",
            "runs",
            "balls_faced",
            "dismissals",
            "fours",
            "sixes",
            safe_ratio("runs", "balls_faced", 100.0).alias("strike_rate"),
            "matches",
        )
    )


PLAYER_CAREER_BOWLING_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, bowler, runs_scored, wides, noballs, bowler_wicket
  FROM ball_by_ball
),
agg AS (
  SELECT bowler,
         count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS balls,
         CAST(sum(coalesce(runs_scored, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) AS BIGINT)
           AS runs_conceded,
         count(*) FILTER (WHERE bowler_wicket) AS wickets,
         count(DISTINCT match_id) AS matches
  FROM d GROUP BY bowler
)
SELECT bowler, balls, runs_conceded, wickets,
       CASE WHEN balls <> 0 THEN 6.0 * runs_conceded / balls END AS economy, matches
FROM agg
"""


def player_career_bowling(ball_by_ball: DataFrame) -> DataFrame:
    """Career bowling per bowler id: legal balls, runs conceded, wickets, economy, matches.

    Runs conceded are off the bat plus wides and no-balls; byes, leg byes and
    penalties are not charged to the bowler.
    """
    d = distinct_deliveries(
        ball_by_ball, ["bowler", "runs_scored", "wides", "noballs", "bowler_wicket"]
    )
    per_match = d.groupBy("bowler", "match_id").agg(
        F.count_if(legal_delivery()).alias("balls"),
        F.sum(runs_conceded()).alias("runs_conceded"),
        count_true("bowler_wicket").alias("wickets"),
    )
    return (
        per_match.groupBy("bowler")
        .agg(
            *(F.sum(c).alias(c) for c in ("balls", "runs_conceded", "wickets")),
            F.count(F.lit(1)).alias("matches"),
        )
        .select(
            "bowler",
            "balls",
            "runs_conceded",
            "wickets",
            safe_ratio("runs_conceded", "balls", 6.0).alias("economy"),
            "matches",
        )
    )


# -------------------------------------------------------------------- seasons

SEASON_TOP_SCORERS_RANKED_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, striker, runs_scored
  FROM ball_by_ball
),
s AS (
  SELECT season, striker AS player_id, CAST(sum(coalesce(runs_scored, 0)) AS BIGINT) AS runs
  FROM d GROUP BY season, striker
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY runs DESC) AS INTEGER) AS rank FROM s)
SELECT season, player_id, runs, rank FROM r WHERE rank <= 10
"""


def season_top_scorers_ranked(ball_by_ball: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest run scorers of each season by striker id; ties at the cut are kept.

    ``rank`` is 1 + the number of strikers with more runs that season, so it
    can skip values.  Spark pushes a partial top-k per group below the
    shuffle, so each task sends at most ``k`` rows (plus ties) per season.
    """
    d = distinct_deliveries(ball_by_ball, ["season", "striker", "runs_scored"])
    per_season = d.groupBy("season", F.col("striker").alias("player_id")).agg(
        F.sum(nz("runs_scored")).alias("runs")
    )
    w = Window.partitionBy("season").orderBy(F.desc("runs"))
    return per_season.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


SEASON_BOUNDARIES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, striker, runs_scored
  FROM ball_by_ball
),
s AS (
  SELECT season, striker,
         count(*) FILTER (WHERE runs_scored = 4) AS fours,
         count(*) FILTER (WHERE runs_scored = 6) AS sixes
  FROM d GROUP BY season, striker
)
SELECT season, striker, fours, sixes, 4 * fours + 6 * sixes AS boundary_runs
FROM s WHERE fours + sixes > 0
"""


def season_boundaries(ball_by_ball: DataFrame) -> DataFrame:
    """Fours and sixes per striker and season, for strikers with at least one boundary."""
    d = distinct_deliveries(ball_by_ball, ["season", "striker", "runs_scored"])
    return (
        d.where(F.col("runs_scored").isin(4, 6))
        .groupBy("season", "striker")
        .agg(
            F.count_if(F.col("runs_scored") == 4).alias("fours"),
            F.count_if(F.col("runs_scored") == 6).alias("sixes"),
        )
        .withColumn("boundary_runs", 4 * F.col("fours") + 6 * F.col("sixes"))
    )


SEASON_SUMMARY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, runs_scored, extra_runs, player_out
  FROM ball_by_ball
)
SELECT season, count(DISTINCT match_id) AS matches, count(*) AS deliveries,
       CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) AS runs,
       count(player_out) AS wickets,
       count(*) FILTER (WHERE runs_scored = 4) AS fours,
       count(*) FILTER (WHERE runs_scored = 6) AS sixes
FROM d GROUP BY season
"""


def season_summary(ball_by_ball: DataFrame) -> DataFrame:
    """One line per season: matches, deliveries, runs (with extras), wickets, fours and sixes."""
    d = distinct_deliveries(
        ball_by_ball, ["season", "runs_scored", "extra_runs", "player_out"]
    )
    per_match = d.groupBy("season", "match_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(total_runs_with_extras()).alias("runs"),
        F.count("player_out").alias("wickets"),
        F.count_if(F.col("runs_scored") == 4).alias("fours"),
        F.count_if(F.col("runs_scored") == 6).alias("sixes"),
    )
    measures = ("deliveries", "runs", "wickets", "fours", "sixes")
    return per_match.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), *(F.sum(c).alias(c) for c in measures)
    )


# ---------------------------------------------------------------- match level

BEST_BOWLING_IN_MATCH_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, bowler, runs_scored, wides, noballs, bowler_wicket
  FROM ball_by_ball
),
f AS (
  SELECT match_id, bowler, count(*) FILTER (WHERE bowler_wicket) AS wickets,
         CAST(sum(coalesce(runs_scored, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) AS BIGINT)
           AS runs_conceded
  FROM d GROUP BY match_id, bowler
)
SELECT match_id, bowler, wickets, runs_conceded FROM (
  SELECT *, rank() OVER (PARTITION BY match_id ORDER BY wickets DESC, runs_conceded ASC) AS r FROM f
) WHERE r = 1
"""


def best_bowling_in_match(ball_by_ball: DataFrame) -> DataFrame:
    """Per match, the bowler(s) with most wickets, then fewest runs conceded; ties all kept."""
    d = distinct_deliveries(
        ball_by_ball, ["bowler", "runs_scored", "wides", "noballs", "bowler_wicket"]
    )
    figures = d.groupBy("match_id", "bowler").agg(
        count_true("bowler_wicket").alias("wickets"),
        F.sum(runs_conceded()).alias("runs_conceded"),
    )
    w = Window.partitionBy("match_id").orderBy(F.desc("wickets"), F.asc("runs_conceded"))
    return figures.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


BOWLER_BATTER_MATCHUPS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, bowler, striker, runs_scored, wides, noballs,
         player_out, bowler_wicket
  FROM ball_by_ball
)
SELECT bowler, striker,
       count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS balls,
       CAST(sum(coalesce(runs_scored, 0)) AS BIGINT) AS runs,
       count(*) FILTER (WHERE player_out = striker AND bowler_wicket) AS dismissals
FROM d GROUP BY bowler, striker
"""


def bowler_batter_matchups(ball_by_ball: DataFrame) -> DataFrame:
    """Every bowler against every striker they met: legal balls, runs off the bat, dismissals."""
    d = distinct_deliveries(
        ball_by_ball,
        ["bowler", "striker", "runs_scored", "wides", "noballs", "player_out", "bowler_wicket"],
    )
    return d.groupBy("bowler", "striker").agg(
        F.count_if(legal_delivery()).alias("balls"),
        F.sum(nz("runs_scored")).alias("runs"),
        count_true((F.col("player_out") == F.col("striker")) & F.col("bowler_wicket")).alias(
            "dismissals"
        ),
    )


BATTER_ROLLING_FORM_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, striker, match_date, runs_scored
  FROM ball_by_ball
),
m AS (
  SELECT striker, match_id, max(match_date) AS match_date,
         CAST(sum(coalesce(runs_scored, 0)) AS BIGINT) AS match_runs
  FROM d GROUP BY striker, match_id
)
SELECT striker, match_id, match_date, match_runs,
       avg(match_runs) OVER (PARTITION BY striker ORDER BY match_date ASC NULLS FIRST, match_id
                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_5
FROM m
"""


def batter_rolling_form(ball_by_ball: DataFrame, span: int = 5, blocks: int | None = None) -> DataFrame:
    """Each striker's runs per match and the mean over that match and the ``span - 1`` before it.

    Deliveries are summed per striker and match first.  The per-match rows
    are then cut into ordered blocks (:func:`ordered_blocks`), so a striker
    who played a large share of all matches spans several tasks instead of
    filling one.  Each block borrows the last ``span - 1`` rows of the
    striker's preceding blocks (found with a window over the small table of
    blocks per striker), and the moving mean runs per (striker, block).
    """
    d = distinct_deliveries(ball_by_ball, ["striker", "match_date", "runs_scored"])
    per_match = d.groupBy("striker", "match_id").agg(
        F.max("match_date").alias("match_date"),
        F.sum(nz("runs_scored")).alias("match_runs"),
    )
    order = [F.asc_nulls_first("match_date"), F.asc("match_id")]
    cut = ordered_blocks(per_match, "striker", order, blocks)
    back = span - 1
    last_first = Window.partitionBy("striker", BLOCK).orderBy(
        F.desc_nulls_last("match_date"), F.desc("match_id")
    )
    tails = (
        cut.withColumn("_r", F.row_number().over(last_first))
        .where(F.col("_r") <= back)
        .select("striker", F.col(BLOCK).alias("_from"), "match_id", "match_date", "match_runs")
    )
    earlier = Window.partitionBy("striker").orderBy(BLOCK).rowsBetween(-back, -1)
    sources = (
        cut.select("striker", BLOCK)
        .distinct()
        .withColumn("_froms", F.collect_list(BLOCK).over(earlier))
        .select("striker", BLOCK, F.explode("_froms").alias("_from"))
    )
    borrowed = sources.join(tails, ["striker", "_from"]).select(
        "striker", BLOCK, "match_id", "match_date", "match_runs", F.lit(True).alias("_borrowed")
    )
    rows = cut.withColumn("_borrowed", F.lit(False)).unionByName(borrowed)
    w = (
        Window.partitionBy("striker", BLOCK)
        .orderBy(*order)
        .rowsBetween(-back, Window.currentRow)
    )
    return (
        rows.withColumn(f"form_{span}", F.avg("match_runs").over(w))
        .where(~F.col("_borrowed"))
        .select("striker", "match_id", "match_date", "match_runs", f"form_{span}")
    )


# --------------------------------------------------------------------- styles

BATTING_STYLE_SPLIT_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, striker, runs_scored, wides
  FROM ball_by_ball
),
p AS (SELECT DISTINCT * FROM player),
j AS (
  SELECT d.season,
         CASE WHEN contains(p.batting_hand, 'Left') THEN 'Left-Handed' ELSE 'Right-Handed' END AS style,
         d.runs_scored, d.wides
  FROM d JOIN p ON d.striker = p.player_id
)
SELECT season, style, CAST(sum(coalesce(runs_scored, 0)) AS BIGINT) AS runs,
       count(*) FILTER (WHERE coalesce(wides = 0, true)) AS balls,
       CASE WHEN count(*) FILTER (WHERE coalesce(wides = 0, true)) <> 0 THEN
         100.0 * sum(coalesce(runs_scored, 0)) / count(*) FILTER (WHERE coalesce(wides = 0, true))
       END AS strike_rate
FROM j GROUP BY season, style
"""


def batting_style_split(ball_by_ball: DataFrame, player: DataFrame) -> DataFrame:
    """Runs, balls faced and strike rate per season for left- and right-handed batting.

    Deliveries are summed per season and striker before meeting the player
    table (copies of either collapse first), so the join carries one row per
    batter-season rather than one per ball.
    """
    d = distinct_deliveries(ball_by_ball, ["season", "striker", "runs_scored", "wides"])
    per_batter = d.groupBy("season", F.col("striker").alias("player_id")).agg(
        F.sum(nz("runs_scored")).alias("runs"), F.count_if(_faced()).alias("balls")
    )
    styles = player.dropDuplicates().select(
        "player_id", batting_style_of(F.col("batting_hand")).alias("style")
    )
    return (
        per_batter.join(styles, "player_id")
        .groupBy("season", "style")
        .agg(F.sum("runs").alias("runs"), F.sum("balls").alias("balls"))
        .withColumn("strike_rate", safe_ratio("runs", "balls", 100.0))
    )


# ---------------------------------------------------------------------- phases

PHASE_SCORING_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, team_batting, runs_scored, extra_runs,
         wides, noballs, player_out
  FROM ball_by_ball
  WHERE innings_no IN (1, 2) AND over_id BETWEEN 1 AND 20
)
SELECT season, team_batting,
       CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id <= 15 THEN 'middle' ELSE 'death' END AS phase,
       CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) AS runs,
       count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS balls,
       count(player_out) AS wickets,
       CASE WHEN count(*) FILTER (WHERE wides = 0 AND noballs = 0) <> 0 THEN
         6.0 * sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0))
           / count(*) FILTER (WHERE wides = 0 AND noballs = 0) END AS run_rate
FROM d GROUP BY 1, 2, 3
"""


def innings_phase(over: Column) -> Column:
    """'powerplay' for overs 1-6, 'middle' for 7-15, 'death' for 16-20."""
    return F.when(over <= 6, "powerplay").when(over <= 15, "middle").otherwise("death")


def phase_scoring(ball_by_ball: DataFrame) -> DataFrame:
    """Runs, legal balls, wickets and run rate per season, batting team and innings phase."""
    rows = ball_by_ball.where(
        F.col("innings_no").isin(1, 2) & F.col("over_id").between(1, 20)
    )
    d = distinct_deliveries(
        rows,
        ["season", "team_batting", "runs_scored", "extra_runs", "wides", "noballs", "player_out"],
    )
    return (
        d.groupBy("season", "team_batting", innings_phase(F.col("over_id")).alias("phase"))
        .agg(
            F.sum(total_runs_with_extras()).alias("runs"),
            F.count_if(legal_delivery()).alias("balls"),
            F.count("player_out").alias("wickets"),
        )
        .withColumn("run_rate", safe_ratio("runs", "balls", 6.0))
    )


DEATH_OVER_BOWLING_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, bowler, runs_scored, extra_runs, wides, noballs
  FROM ball_by_ball
  WHERE innings_no IN (1, 2) AND over_id BETWEEN 16 AND 20
),
a AS (
  SELECT season, bowler,
         count(*) FILTER (WHERE wides = 0 AND noballs = 0) AS balls,
         CAST(sum(coalesce(runs_scored, 0) + coalesce(wides, 0) + coalesce(noballs, 0)) AS BIGINT)
           AS runs_conceded,
         count(*) FILTER (WHERE wides = 0 AND noballs = 0 AND runs_scored = 0 AND extra_runs = 0)
           AS dot_balls
  FROM d GROUP BY season, bowler
)
SELECT season, bowler, balls, runs_conceded, dot_balls,
       CASE WHEN balls <> 0 THEN 6.0 * runs_conceded / balls END AS economy
FROM a
"""


def death_over_bowling(ball_by_ball: DataFrame, first_over: int = 16, last_over: int = 20) -> DataFrame:
    """Bowling in the death overs per bowler and season: legal balls, runs, dot balls, economy."""
    rows = ball_by_ball.where(
        F.col("innings_no").isin(1, 2) & F.col("over_id").between(first_over, last_over)
    )
    d = distinct_deliveries(
        rows, ["season", "bowler", "runs_scored", "extra_runs", "wides", "noballs"]
    )
    dot = legal_delivery() & (F.col("runs_scored") == 0) & (F.col("extra_runs") == 0)
    return (
        d.groupBy("season", "bowler")
        .agg(
            F.count_if(legal_delivery()).alias("balls"),
            F.sum(runs_conceded()).alias("runs_conceded"),
            F.count_if(dot).alias("dot_balls"),
        )
        .withColumn("economy", safe_ratio("runs_conceded", "balls", 6.0))
    )


DEATH_OVER_BATTING_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, striker, runs_scored, wides, player_out
  FROM ball_by_ball
  WHERE innings_no IN (1, 2) AND over_id BETWEEN 16 AND 20
),
a AS (
  SELECT season, striker,
         count(*) FILTER (WHERE coalesce(wides = 0, true)) AS balls,
         CAST(sum(coalesce(runs_scored, 0)) AS BIGINT) AS runs,
         count(*) FILTER (WHERE runs_scored = 4) AS fours,
         count(*) FILTER (WHERE runs_scored = 6) AS sixes,
         count(*) FILTER (WHERE player_out = striker) AS dismissals
  FROM d GROUP BY season, striker
)
SELECT season, striker, balls, runs, fours, sixes, dismissals,
       CASE WHEN balls <> 0 THEN 100.0 * runs / balls END AS strike_rate
FROM a
"""


def death_over_batting(ball_by_ball: DataFrame, first_over: int = 16, last_over: int = 20) -> DataFrame:
    """Batting in the death overs per striker and season: balls faced, runs, boundaries, outs, strike rate.

    Balls faced exclude wides only; a dismissal is a delivery whose
    ``player_out`` is the striker.
    """
    rows = ball_by_ball.where(
        F.col("innings_no").isin(1, 2) & F.col("over_id").between(first_over, last_over)
    )
    d = distinct_deliveries(rows, ["season", "striker", "runs_scored", "wides", "player_out"])
    return (
        d.groupBy("season", "striker")
        .agg(
            F.count_if(_faced()).alias("balls"),
            F.sum(nz("runs_scored")).alias("runs"),
            F.count_if(F.col("runs_scored") == 4).alias("fours"),
            F.count_if(F.col("runs_scored") == 6).alias("sixes"),
            F.count_if(F.col("player_out") == F.col("striker")).alias("dismissals"),
        )
        .withColumn("strike_rate", safe_ratio("runs", "balls", 100.0))
    )


EXTRAS_BY_TEAM_SEASON_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, season, team_bowling, wides, noballs, byes,
         legbyes, penalty, extra_runs
  FROM ball_by_ball
)
SELECT season, team_bowling,
       CAST(sum(coalesce(wides, 0)) AS BIGINT) AS wides,
       CAST(sum(coalesce(noballs, 0)) AS BIGINT) AS noballs,
       CAST(sum(coalesce(byes, 0)) AS BIGINT) AS byes,
       CAST(sum(coalesce(legbyes, 0)) AS BIGINT) AS legbyes,
       CAST(sum(coalesce(penalty, 0)) AS BIGINT) AS penalty,
       CAST(sum(coalesce(extra_runs, 0)) AS BIGINT) AS total_extras
FROM d GROUP BY season, team_bowling
"""


def extras_by_team_season(ball_by_ball: DataFrame) -> DataFrame:
    """Extras conceded per bowling team and season, by kind, and in total."""
    kinds = ["wides", "noballs", "byes", "legbyes", "penalty"]
    d = distinct_deliveries(ball_by_ball, ["season", "team_bowling", *kinds, "extra_runs"])
    return d.groupBy("season", "team_bowling").agg(
        *(F.sum(nz(k)).cast("bigint").alias(k) for k in kinds),
        F.sum(nz("extra_runs")).cast("bigint").alias("total_extras"),
    )


KEEPER_DISMISSALS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, fielders, keeper_catch, out_type
  FROM ball_by_ball
),
a AS (
  SELECT fielders AS fielder,
         count(*) FILTER (WHERE keeper_catch) AS catches,
         count(*) FILTER (WHERE out_type = 'stumped') AS stumpings
  FROM d WHERE fielders IS NOT NULL GROUP BY fielders
)
SELECT * FROM a WHERE catches + stumpings > 0
"""


def keeper_dismissals(ball_by_ball: DataFrame) -> DataFrame:
    """Catches and stumpings per fielder id for wicket-keeping dismissals."""
    d = distinct_deliveries(ball_by_ball, ["fielders", "keeper_catch", "out_type"])
    return (
        d.where(F.col("fielders").isNotNull())
        .groupBy(F.col("fielders").alias("fielder"))
        .agg(
            count_true("keeper_catch").alias("catches"),
            F.count_if(F.col("out_type") == "stumped").alias("stumpings"),
        )
        .where((F.col("catches") + F.col("stumpings")) > 0)
    )


def bowler_pressure_index(ball_by_ball: DataFrame) -> DataFrame:
    """Dot-ball share and boundaries conceded per bowler and phase of innings 1 and 2.

    Legal balls and dot balls need known wides and no-balls; boundaries count on
    any delivery.  Overs 1-6 are the powerplay, 7-15 the middle and 16-20 the death.
    """
    balls = distinct_deliveries(ball_by_ball, ["bowler", "wides", "noballs", "runs_scored", "extra_runs"]).where(
        F.col("innings_no").isin(1, 2) & F.col("over_id").between(1, 20)
    )
    over = F.col("over_id")
    phase = F.when(over <= 6, "powerplay").when(over <= 15, "middle").otherwise("death")
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    counts = balls.groupBy("bowler", phase.alias("phase")).agg(
        F.count_if(legal).alias("balls"),
        F.count_if(legal & (F.col("runs_scored") == 0) & (F.col("extra_runs") == 0)).alias("dot_balls"),
        F.count_if(F.col("runs_scored").isin(4, 6)).alias("boundaries"),
    )
    share = F.when(F.col("balls") > 0, F.col("dot_balls") / F.col("balls"))
    return counts.select("bowler", "phase", "balls", "dot_balls", share.alias("dot_share"), "boundaries")
