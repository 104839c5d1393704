"""DuckDB statements of the enrichment transforms, used to test them.

Each reads the source tables registered under their names and returns what the
matching transform in :mod:`matchlytics.operators.enrich` returns.
"""

ENRICH_BALL_BY_BALL_SQL = """
SELECT b.*,
       CAST(sum(runs_scored) OVER (
         PARTITION BY match_id, innings_no ORDER BY over_id ASC NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_runs,
       coalesce(runs_scored + extra_runs > 6 OR bowler_wicket, false) AS high_impact
FROM ball_by_ball b
WHERE wides = 0 AND noballs = 0
"""

ENRICH_MATCH_SQL = """
SELECT m.*,
       CAST(year(match_date) AS INTEGER) AS year,
       CAST(month(match_date) AS INTEGER) AS month,
       CAST(dayofmonth(match_date) AS INTEGER) AS dayofmonth,
       CASE WHEN win_margin >= 100 THEN 'high' WHEN win_margin >= 50 THEN 'medium'
            ELSE 'low' END AS win_margin_category,
       CASE WHEN toss_winner = match_winner THEN 'Yes' ELSE 'No' END AS toss_match_winner
FROM matches m
"""

ENRICH_PLAYER_SQL = """
SELECT player_sk, player_id,
       lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
       dob,
       coalesce(batting_hand, 'unknown') AS batting_hand,
       coalesce(bowling_skill, 'unknown') AS bowling_skill,
       country_name,
       CASE WHEN contains(coalesce(batting_hand, 'unknown'), 'Left') THEN 'Left-Handed'
            ELSE 'Right-Handed' END AS batting_style
FROM player
"""

# With ``as_of`` pinned to 2024-01-01.
ENRICH_PLAYER_MATCH_SQL = """
SELECT pm.*,
       CASE WHEN age_as_on_match >= 35 THEN 'Veteran' ELSE 'Non-Veteran' END AS veteran_status,
       CAST(2024 - season_year AS INTEGER) AS years_since_debut
FROM player_match pm
"""

# The single transforms, each applied as in the enrichment chain.
LEGAL_DELIVERIES_SQL = "SELECT * FROM ball_by_ball WHERE wides = 0 AND noballs = 0"

RUNNING_TOTAL_RUNS_SQL = """
SELECT b.*,
       CAST(sum(runs_scored) OVER (
         PARTITION BY match_id, innings_no ORDER BY over_id ASC NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_runs
FROM ball_by_ball b
WHERE wides = 0 AND noballs = 0
"""

HIGH_IMPACT_DELIVERIES_SQL = ENRICH_BALL_BY_BALL_SQL

MATCH_DATE_PARTS_SQL = """
SELECT m.*, CAST(year(match_date) AS INTEGER) AS year, CAST(month(match_date) AS INTEGER) AS month,
       CAST(dayofmonth(match_date) AS INTEGER) AS dayofmonth
FROM matches m
"""

WIN_MARGIN_CATEGORY_SQL = """
SELECT m.*, CASE WHEN win_margin >= 100 THEN 'high' WHEN win_margin >= 50 THEN 'medium'
                 ELSE 'low' END AS win_margin_category
FROM matches m
"""

TOSS_MATCH_WINNER_SQL = """
SELECT m.*, CASE WHEN toss_winner = match_winner THEN 'Yes' ELSE 'No' END AS toss_match_winner
FROM matches m
"""

NORMALIZE_PLAYER_NAMES_SQL = """
SELECT player_sk, player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name,
       dob, batting_hand, bowling_skill, country_name
FROM player
"""

FILL_PLAYER_DEFAULTS_SQL = """
SELECT player_sk, player_id, player_name, dob, coalesce(batting_hand, 'unknown') AS batting_hand,
       coalesce(bowling_skill, 'unknown') AS bowling_skill, country_name
FROM player
"""

BATTING_STYLE_SQL = """
SELECT player_sk, player_id, player_name, dob, coalesce(batting_hand, 'unknown') AS batting_hand,
       coalesce(bowling_skill, 'unknown') AS bowling_skill, country_name,
       CASE WHEN contains(coalesce(batting_hand, 'unknown'), 'Left') THEN 'Left-Handed'
            ELSE 'Right-Handed' END AS batting_style
FROM player
"""

VETERAN_STATUS_SQL = """
SELECT pm.*, CASE WHEN age_as_on_match >= 35 THEN 'Veteran' ELSE 'Non-Veteran' END AS veteran_status
FROM player_match pm
"""

# With ``as_of`` pinned to 2024-01-01.
YEARS_SINCE_DEBUT_SQL = """
SELECT pm.*, CAST(2024 - season_year AS INTEGER) AS years_since_debut FROM player_match pm
"""
