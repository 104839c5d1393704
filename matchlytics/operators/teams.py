"""Team, toss, venue and squad records built from matches and appearances.

Match-level reports count each match row once: exact repeated rows of
``matches`` collapse first.  A match counts for both of its teams by turning
each row into two (team, opponent) rows with ``inline`` over a two-element
array, so the table is scanned once rather than unioned with itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.blocks import BLOCK, ordered_blocks
from matchlytics.functions.columns import (
    distinct_deliveries,
    safe_ratio,
    total_runs_with_extras,
)
from matchlytics.operators.enrich import margin_band


def _won(team: str | Column) -> Column:
    t = F.col(team) if isinstance(team, str) else team
    return F.col("match_winner") == t


def _sides(matches: DataFrame, *carry: str) -> DataFrame:
    """One row per match and side: ``team``, ``opponent`` plus the ``carry`` columns."""
    pairs = F.array(
        F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent")),
        F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent")),
    )
    return matches.select(*carry, F.inline(pairs))


# ------------------------------------------------------------------ standings

TEAM_SEASON_STANDINGS_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches),
s AS (
  SELECT season_year, team1 AS team, team2 AS opponent, match_winner FROM m
  UNION ALL
  SELECT season_year, team2 AS team, team1 AS opponent, match_winner FROM m
)
SELECT season_year, team, count(*) AS played,
       count(*) FILTER (WHERE match_winner = team) AS won,
       count(*) FILTER (WHERE match_winner = opponent) AS lost,
       count(*) FILTER (WHERE match_winner IS NULL) AS no_decision
FROM s WHERE team IS NOT NULL
GROUP BY season_year, team
"""


def team_season_standings(matches: DataFrame) -> DataFrame:
    """Per season and team: matches played, won, lost and without a winner.

    A winner naming neither side counts in ``played`` only.
    """
    sides = _sides(matches.dropDuplicates(), "season_year", "match_winner")
    return (
        sides.where(F.col("team").isNotNull())
        .groupBy("season_year", "team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count_if(_won("team")).alias("won"),
            F.count_if(_won("opponent")).alias("lost"),
            F.count_if(F.col("match_winner").isNull()).alias("no_decision"),
        )
    )


HEAD_TO_HEAD_RECORDS_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM matches
  WHERE team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> team2
),
p AS (SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, match_winner FROM m)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE match_winner = team_a) AS team_a_wins,
       count(*) FILTER (WHERE match_winner = team_b) AS team_b_wins,
       count(*) - count(*) FILTER (WHERE match_winner = team_a)
                - count(*) FILTER (WHERE match_winner = team_b) AS no_decision
FROM p GROUP BY team_a, team_b
"""


def head_to_head_records(matches: DataFrame) -> DataFrame:
    """Results between each unordered pair of teams (``team_a < team_b`` in binary order)."""
    m = matches.dropDuplicates().where(
        F.col("team1").isNotNull() & F.col("team2").isNotNull() & (F.col("team1") != F.col("team2"))
    )
    pairs = m.select(
        F.least("team1", "team2").alias("team_a"),
        F.greatest("team1", "team2").alias("team_b"),
        "match_winner",
    )
    return (
        pairs.groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(_won("team_a")).alias("team_a_wins"),
            F.count_if(_won("team_b")).alias("team_b_wins"),
        )
        .withColumn(
            "no_decision", F.col("matches") - F.col("team_a_wins") - F.col("team_b_wins")
        )
    )


TEAM_WIN_STREAKS_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM matches WHERE match_date IS NOT NULL AND match_winner IS NOT NULL
),
s AS (
  SELECT match_id, match_date, team1 AS team, match_winner FROM m
  UNION ALL
  SELECT match_id, match_date, team2 AS team, match_winner FROM m
),
g AS (
  SELECT team, match_winner = team AS won,
         sum(CASE WHEN match_winner = team THEN 0 ELSE 1 END)
           OVER (PARTITION BY team ORDER BY match_date, match_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM s WHERE team IS NOT NULL
)
SELECT team, CAST(max(n) AS INTEGER) AS longest_streak FROM (
  SELECT team, run_id, count(*) FILTER (WHERE won) AS n FROM g GROUP BY team, run_id
) GROUP BY team
"""


def _combine_streaks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Fold one team's block summaries, in block order, into its longest winning run."""
    best = run = 0
    for row in blocks.sort_values("_block").itertuples(index=False):
        if row.losses == 0:
            run += row.n
            best = max(best, run)
        else:
            best = max(best, run + row.prefix, row.best)
            run = row.suffix
    return pd.DataFrame({"team": [blocks["team"].iloc[0]], "longest_streak": [int(best)]})


def team_win_streaks(matches: DataFrame, blocks: int | None = None) -> DataFrame:
    """Longest run of consecutive wins per team, in date then match-id order.

    Each team's matches are cut into ordered blocks (:func:`ordered_blocks`),
    so a team that played a large share of all matches spans several tasks.
    Within a block, a running count of non-wins labels the runs of wins
    (gaps and islands), giving the block's leading run, trailing run, best
    run and whether it holds only wins.  Those summaries, a handful per team
    and block, are folded in block order per team to join runs that cross
    block boundaries.
    """
    m = matches.dropDuplicates().where(
        F.col("match_date").isNotNull() & F.col("match_winner").isNotNull()
    )
    sides = _sides(m, "match_id", "match_date", "match_winner").where(F.col("team").isNotNull())
    games = sides.select("team", "match_date", "match_id", _won("team").alias("won"))
    order = [F.asc("match_date"), F.asc("match_id")]
    cut = ordered_blocks(games, "team", order, blocks)
    w = (
        Window.partitionBy("team", BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    labelled = cut.withColumn("run_id", F.sum(F.when(F.col("won"), 0).otherwise(1)).over(w))
    runs = labelled.groupBy("team", BLOCK, "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("won").alias("wins")
    )
    summary = runs.groupBy("team", BLOCK).agg(
        F.sum("rows").alias("n"),
        F.max("run_id").alias("losses"),
        F.coalesce(F.sum(F.when(F.col("run_id") == 0, F.col("wins"))), F.lit(0)).alias("prefix"),
        F.max_by("wins", "run_id").alias("suffix"),
        F.max("wins").alias("best"),
    )
    folded = summary.select(
        "team",
        F.col(BLOCK).cast("int").alias(BLOCK),
        *(F.col(c).cast("long").alias(c) for c in ("n", "losses", "prefix", "suffix", "best")),
    ).groupBy("team").applyInPandas(_combine_streaks, "team string, longest_streak int")
    return folded


# ----------------------------------------------------------------------- toss

VENUE_TOSS_DECISIONS_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM matches
  WHERE venue_name IS NOT NULL AND toss_name IS NOT NULL AND toss_winner IS NOT NULL
)
SELECT venue_name, toss_name, count(*) AS matches,
       count(*) FILTER (WHERE match_winner = toss_winner) AS toss_winner_won,
       100.0 * count(*) FILTER (WHERE match_winner = toss_winner) / count(*) AS win_pct
FROM m GROUP BY venue_name, toss_name
"""


def venue_toss_decisions(matches: DataFrame) -> DataFrame:
    """Per venue and toss decision: matches and how often the toss winner won."""
    m = matches.dropDuplicates().where(
        F.col("venue_name").isNotNull()
        & F.col("toss_name").isNotNull()
        & F.col("toss_winner").isNotNull()
    )
    return (
        m.groupBy("venue_name", "toss_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(_won("toss_winner")).alias("toss_winner_won"),
        )
        .withColumn("win_pct", safe_ratio("toss_winner_won", "matches", 100.0))
    )


TOSS_DECISION_TRENDS_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches)
SELECT season_year, count(toss_name) AS tosses,
       count(*) FILTER (WHERE toss_name = 'field') AS field_choices,
       CASE WHEN count(toss_name) <> 0 THEN
         100.0 * count(*) FILTER (WHERE toss_name = 'field') / count(toss_name) END AS field_pct,
       count(*) FILTER (WHERE match_winner = toss_winner) AS toss_winner_won
FROM m GROUP BY season_year
"""


def toss_decision_trends(matches: DataFrame) -> DataFrame:
    """Per season: tosses, how often the winner chose to field, and how often the toss winner won."""
    return (
        matches.dropDuplicates()
        .groupBy("season_year")
        .agg(
            F.count("toss_name").alias("tosses"),
            F.count_if(F.col("toss_name") == "field").alias("field_choices"),
            F.count_if(_won("toss_winner")).alias("toss_winner_won"),
        )
        .select(
            "season_year",
            "tosses",
            "field_choices",
            safe_ratio("field_choices", "tosses", 100.0).alias("field_pct"),
            "toss_winner_won",
        )
    )


VENUE_CHASING_BIAS_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM matches
  WHERE toss_winner IN (team1, team2) AND toss_name IN ('bat', 'field')
    AND match_winner IN (team1, team2)
),
f AS (
  SELECT venue_name, match_winner,
         CASE WHEN toss_name = 'bat' THEN toss_winner
              WHEN toss_winner = team1 THEN team2 ELSE team1 END AS batting_first
  FROM m
)
SELECT venue_name, count(*) AS results,
       count(*) FILTER (WHERE match_winner = batting_first) AS batting_first_wins,
       count(*) FILTER (WHERE match_winner <> batting_first) AS chasing_wins
FROM f GROUP BY venue_name
"""


def venue_chasing_bias(matches: DataFrame) -> DataFrame:
    """Per venue: decided matches, wins by the side batting first and by the chasing side."""
    t1, t2 = F.col("team1"), F.col("team2")
    m = matches.dropDuplicates().where(
        F.col("toss_winner").isin(t1, t2)
        & F.col("toss_name").isin("bat", "field")
        & F.col("match_winner").isin(t1, t2)
    )
    first = (
        F.when(F.col("toss_name") == "bat", F.col("toss_winner"))
        .when(F.col("toss_winner") == t1, t2)
        .otherwise(t1)
    )
    return m.groupBy("venue_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(_won(first)).alias("batting_first_wins"),
        F.count_if(~_won(first)).alias("chasing_wins"),
    )


# -------------------------------------------------------------------- results

WIN_MARGIN_BANDS_BY_TYPE_SQL = """
WITH m AS (
  SELECT DISTINCT * FROM matches
  WHERE win_type IN ('runs', 'wickets') AND win_margin IS NOT NULL
)
SELECT win_type,
       CASE WHEN win_type = 'runs' THEN
              CASE WHEN win_margin >= 100 THEN 'high' WHEN win_margin >= 50 THEN 'medium' ELSE 'low' END
            ELSE
              CASE WHEN win_margin >= 8 THEN 'high' WHEN win_margin >= 5 THEN 'medium' ELSE 'low' END
       END AS band,
       count(*) AS matches
FROM m GROUP BY 1, 2
"""


def win_margin_bands_by_type(matches: DataFrame) -> DataFrame:
    """Matches per win type and margin band, with runs and wickets on their own scales."""
    m = matches.dropDuplicates().where(
        F.col("win_type").isin("runs", "wickets") & F.col("win_margin").isNotNull()
    )
    margin = F.col("win_margin")
    band = F.when(F.col("win_type") == "runs", margin_band(margin, 100, 50)).otherwise(
        margin_band(margin, 8, 5)
    )
    return m.groupBy("win_type", band.alias("band")).agg(F.count(F.lit(1)).alias("matches"))


MATCH_INNINGS_TOTALS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, runs_scored, extra_runs
  FROM ball_by_ball
),
t AS (
  SELECT match_id,
         CAST(sum(CASE WHEN innings_no = 1 THEN coalesce(runs_scored, 0) + coalesce(extra_runs, 0) END)
              AS BIGINT) AS innings_1,
         CAST(sum(CASE WHEN innings_no = 2 THEN coalesce(runs_scored, 0) + coalesce(extra_runs, 0) END)
              AS BIGINT) AS innings_2
  FROM d GROUP BY match_id
),
m AS (SELECT DISTINCT * FROM matches)
SELECT t.match_id, innings_1, innings_2, innings_1 - innings_2 AS run_difference,
       m.match_winner, m.win_type
FROM t LEFT JOIN m ON t.match_id = m.match_id
"""


def match_innings_totals(ball_by_ball: DataFrame, matches: DataFrame) -> DataFrame:
    """Both innings totals (with extras) of every match, their difference and the recorded result."""
    d = distinct_deliveries(ball_by_ball, ["runs_scored", "extra_runs"])
    runs = total_runs_with_extras()
    totals = d.groupBy("match_id").agg(
        F.sum(F.when(F.col("innings_no") == 1, runs)).alias("innings_1"),
        F.sum(F.when(F.col("innings_no") == 2, runs)).alias("innings_2"),
    )
    results = matches.dropDuplicates().select("match_id", "match_winner", "win_type")
    return totals.join(results, "match_id", "left").select(
        "match_id",
        "innings_1",
        "innings_2",
        (F.col("innings_1") - F.col("innings_2")).alias("run_difference"),
        "match_winner",
        "win_type",
    )


VENUE_PAR_SCORES_SQL = """
WITH d AS (
  SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id)
         match_id, innings_no, over_id, ball_id, runs_scored, extra_runs
  FROM ball_by_ball WHERE innings_no = 1
),
t AS (
  SELECT match_id, CAST(sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0)) AS BIGINT) AS total
  FROM d GROUP BY match_id
),
m AS (SELECT DISTINCT match_id, venue_name, season_year FROM matches)
SELECT m.venue_name, m.season_year, count(*) AS innings, avg(t.total) AS par_score,
       max(t.total) AS highest, min(t.total) AS lowest
FROM t JOIN m ON t.match_id = m.match_id
GROUP BY m.venue_name, m.season_year
"""


def venue_par_scores(ball_by_ball: DataFrame, matches: DataFrame) -> DataFrame:
    """First-innings totals (with extras) per venue and season: count, mean (the par), highest, lowest.

    Deliveries collapse to one total per match before meeting the matches
    table, whose distinct (match, venue, season) rows give the venue.
    """
    d = distinct_deliveries(ball_by_ball.where(F.col("innings_no") == 1), ["runs_scored", "extra_runs"])
    totals = d.groupBy("match_id").agg(F.sum(total_runs_with_extras()).alias("total"))
    venues = matches.select("match_id", "venue_name", "season_year").distinct()
    return (
        totals.join(venues, "match_id")
        .groupBy("venue_name", "season_year")
        .agg(
            F.count(F.lit(1)).alias("innings"),
            F.avg("total").alias("par_score"),
            F.max("total").alias("highest"),
            F.min("total").alias("lowest"),
        )
    )


# ---------------------------------------------------------------- appearances

SQUAD_AGE_PROFILE_SQL = """
WITH pm AS (SELECT DISTINCT * FROM player_match)
SELECT season_year, player_team, count(*) AS appearances, avg(age_as_on_match) AS mean_age,
       count(*) FILTER (WHERE age_as_on_match >= 35) AS veterans
FROM pm GROUP BY season_year, player_team
"""


def squad_age_profile(player_match: DataFrame, veteran_age: int = 35) -> DataFrame:
    """Per season and team: appearances, mean age on match day and veteran appearances."""
    return (
        player_match.dropDuplicates()
        .groupBy("season_year", "player_team")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.avg("age_as_on_match").alias("mean_age"),
            F.count_if(F.col("age_as_on_match") >= veteran_age).alias("veterans"),
        )
    )


CAPTAIN_RECORDS_SQL = """
WITH c AS (
  SELECT player_id, match_id, bool_or(coalesce(isplayers_team_won, false)) AS won
  FROM player_match WHERE role_desc IN ('Captain', 'CaptainKeeper')
  GROUP BY player_id, match_id
)
SELECT player_id, count(*) AS matches, count(*) FILTER (WHERE won) AS wins,
       100.0 * count(*) FILTER (WHERE won) / count(*) AS win_pct
FROM c GROUP BY player_id
"""


def captain_records(player_match: DataFrame) -> DataFrame:
    """Matches captained and won per player id (distinct matches)."""
    per_match = (
        player_match.where(F.col("role_desc").isin("Captain", "CaptainKeeper"))
        .groupBy("player_id", "match_id")
        .agg(F.bool_or(F.coalesce("isplayers_team_won", F.lit(False))).alias("won"))
    )
    return (
        per_match.groupBy("player_id")
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if("won").alias("wins"))
        .withColumn("win_pct", safe_ratio("wins", "matches", 100.0))
    )


PLAYER_OF_MATCH_AWARDS_SQL = """
SELECT player_id, count(DISTINCT match_id) AS awards, count(DISTINCT season_year) AS seasons
FROM player_match WHERE is_manofthematch
GROUP BY player_id
"""


def player_of_match_awards(player_match: DataFrame) -> DataFrame:
    """Player-of-the-match awards (distinct matches) and the seasons they span, per player id."""
    return (
        player_match.where(F.col("is_manofthematch"))
        .groupBy("player_id")
        .agg(
            F.count_distinct("match_id").alias("awards"),
            F.count_distinct("season_year").alias("seasons"),
        )
    )


PLAYER_TEAM_HISTORY_SQL = """
SELECT player_id, season_year,
       coalesce(list_sort(list_distinct(list(player_team) FILTER (WHERE player_team IS NOT NULL))),
                []::VARCHAR[]) AS teams,
       count(DISTINCT match_id) AS appearances
FROM player_match GROUP BY player_id, season_year
"""


def player_team_history(player_match: DataFrame) -> DataFrame:
    """Per player id and season: the teams appeared for (sorted, distinct) and distinct matches."""
    return player_match.groupBy("player_id", "season_year").agg(
        F.sort_array(F.collect_set("player_team")).alias("teams"),
        F.count_distinct("match_id").alias("appearances"),
    )
