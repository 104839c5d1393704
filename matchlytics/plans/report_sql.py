"""The eight league reports as Spark SQL over named, enriched tables.

The enriched tables already hold only legal deliveries and cleaned player
names, so the statements join and aggregate only.  Each statement sums
deliveries on the join keys before meeting the dimension tables (the same
plan shape as :mod:`matchlytics.operators.reports`), and takes the table
names as placeholders: temp views in a session, or published catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEASON_BATTING_LEADERBOARD = """
WITH per_match AS (
  SELECT match_id, {batter} AS player_id, SUM(runs_scored) AS runs
  FROM {ball_by_ball} GROUP BY match_id, {batter}
),
per_season AS (
  SELECT pm.player_id, m.season_year, SUM(r.runs) AS runs
  FROM per_match r
  JOIN {player_match} pm ON r.match_id = pm.match_id AND r.player_id = pm.player_id
  JOIN {matches} m ON r.match_id = m.match_id
  GROUP BY pm.player_id, m.season_year
)
SELECT p.player_name, s.season_year, SUM(s.runs) AS total_runs
FROM per_season s JOIN {player} p ON s.player_id = p.player_id
GROUP BY p.player_name, s.season_year
ORDER BY s.season_year, total_runs DESC, p.player_name
"""

POWERPLAY_BOWLING_ECONOMY = """
WITH per_match AS (
  SELECT match_id, bowler AS player_id, SUM(runs_scored) AS runs, COUNT(runs_scored) AS scored,
         COUNT(bowler_wicket) AS wickets
  FROM {ball_by_ball} WHERE over_id <= 6 GROUP BY match_id, bowler
),
per_player AS (
  SELECT pm.player_id, SUM(r.runs) AS runs, SUM(r.scored) AS scored, SUM(r.wickets) AS wickets
  FROM per_match r
  JOIN {player_match} pm ON r.match_id = pm.match_id AND r.player_id = pm.player_id
  GROUP BY pm.player_id
)
SELECT p.player_name,
       CASE WHEN SUM(x.scored) > 0 THEN CAST(SUM(x.runs) AS DOUBLE) / SUM(x.scored) END
         AS avg_runs_per_ball,
       SUM(x.wickets) AS total_wickets
FROM per_player x JOIN {player} p ON x.player_id = p.player_id
GROUP BY p.player_name
ORDER BY avg_runs_per_ball, total_wickets DESC, p.player_name
"""

TOSS_IMPACT_BY_MATCH = """
SELECT match_id, toss_winner, toss_name, match_winner,
       CASE WHEN toss_winner = match_winner THEN 'Won' ELSE 'Lost' END AS match_outcome
FROM {matches}
WHERE toss_name IS NOT NULL
ORDER BY match_id
"""

BATTING_IN_WINS = """
WITH per_match AS (
  SELECT match_id, striker AS player_id, SUM(runs_scored) AS runs, COUNT(runs_scored) AS scored,
         COUNT(*) AS balls
  FROM {ball_by_ball} GROUP BY match_id, striker
),
per_player AS (
  SELECT pm.player_id, SUM(r.runs) AS runs, SUM(r.scored) AS scored, SUM(r.balls) AS balls
  FROM per_match r
  JOIN {player_match} pm ON r.match_id = pm.match_id AND r.player_id = pm.player_id
  JOIN {matches} m ON pm.match_id = m.match_id
  WHERE m.match_winner = pm.player_team
  GROUP BY pm.player_id
)
SELECT p.player_name,
       CASE WHEN SUM(x.scored) > 0 THEN CAST(SUM(x.runs) AS DOUBLE) / SUM(x.scored) END
         AS avg_runs_in_wins,
       SUM(x.balls) AS innings_played
FROM per_player x JOIN {player} p ON x.player_id = p.player_id
GROUP BY p.player_name
ORDER BY avg_runs_in_wins DESC, p.player_name
"""

VENUE_SCORES = """
WITH per_match AS (
  SELECT match_id, SUM(runs_scored) AS runs FROM {ball_by_ball} GROUP BY match_id
),
match_totals AS (
  SELECT r.match_id, m.venue_name, SUM(r.runs) AS total_runs
  FROM per_match r JOIN {matches} m ON r.match_id = m.match_id
  GROUP BY r.match_id, m.venue_name
)
SELECT venue_name, AVG(total_runs) AS avg_score, MAX(total_runs) AS highest_score
FROM match_totals GROUP BY venue_name
ORDER BY avg_score DESC, venue_name
"""

DISMISSAL_FREQUENCY = """
SELECT out_type, COUNT(*) AS frequency
FROM {ball_by_ball}
WHERE out_type IS NOT NULL
GROUP BY out_type
ORDER BY frequency DESC, out_type
"""

TEAM_TOSS_PERFORMANCE = """
SELECT team1, COUNT(*) AS matches_played,
       COUNT_IF(toss_winner = match_winner) AS wins_after_toss
FROM {matches}
WHERE toss_winner = team1
GROUP BY team1
ORDER BY wins_after_toss DESC, team1
"""

MATCH_SCORECARD = """
WITH per_key AS (
  SELECT match_id, team_batting, striker_batting_position AS player_id, SUM(runs_scored) AS runs
  FROM {ball_by_ball} GROUP BY match_id, team_batting, striker_batting_position
),
per_team AS (
  SELECT r.match_id, m.match_date, t.team_name AS team_batting, r.player_id, SUM(r.runs) AS runs
  FROM per_key r
  JOIN {matches} m ON r.match_id = m.match_id
  JOIN {team} t ON r.team_batting = t.team_name
  GROUP BY r.match_id, m.match_date, t.team_name, r.player_id
)
SELECT x.match_id, x.match_date, x.team_batting, p.player_name, SUM(x.runs) AS total_runs
FROM per_team x
JOIN (SELECT * FROM {player} WHERE player_id IN (SELECT player_id FROM per_key)) p
  ON x.player_id = p.player_id
GROUP BY x.match_id, x.match_date, x.team_batting, p.player_name
ORDER BY total_runs DESC, x.match_id, x.team_batting, p.player_name
"""

# The seven reports of an interactive session, in order.
SESSION_REPORTS = {
    "season_batting_leaderboard": SEASON_BATTING_LEADERBOARD,
    "powerplay_bowling_economy": POWERPLAY_BOWLING_ECONOMY,
    "toss_impact_by_match": TOSS_IMPACT_BY_MATCH,
    "batting_in_wins": BATTING_IN_WINS,
    "venue_scores": VENUE_SCORES,
    "dismissal_frequency": DISMISSAL_FREQUENCY,
    "team_toss_performance": TEAM_TOSS_PERFORMANCE,
}

# The eight reports over published tables: the scorecard joins, and the
# leaderboard credits, the batting position rather than the striker.
PUBLISHED_REPORTS = {
    "season_batting_by_position": SEASON_BATTING_LEADERBOARD,
    "powerplay_bowling_economy": POWERPLAY_BOWLING_ECONOMY,
    "toss_impact_by_match": TOSS_IMPACT_BY_MATCH,
    "batting_in_wins": BATTING_IN_WINS,
    "venue_scores": VENUE_SCORES,
    "dismissal_frequency": DISMISSAL_FREQUENCY,
    "team_toss_performance": TEAM_TOSS_PERFORMANCE,
    "match_scorecard": MATCH_SCORECARD,
}


def run_reports(
    spark: SparkSession, statements: dict[str, str], names: dict[str, str]
) -> dict[str, DataFrame]:
    """Plan each report over the tables named in ``names`` (source name -> table name)."""
    out = {}
    for key, text in statements.items():
        batter = "striker_batting_position" if key == "season_batting_by_position" else "striker"
        out[key] = spark.sql(text.format(batter=batter, **names))
    return out
