"""Declared schemas of the league's source tables.

Every column is nullable and columns bind by position, so the order here
matters: raw CSV exports carry header names that differ in case, and those
names are ignored.  Player, match and appearance ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Deliveries: one row per ball bowled (grain match_id, innings_no, over_id, ball_id).
BALL_BY_BALL_DDL = (
    "match_id bigint, over_id int, ball_id int, innings_no int, team_batting string, "
    "team_bowling string, striker_batting_position int, extra_type string, runs_scored int, "
    "extra_runs int, wides int, legbyes int, byes int, noballs int, penalty int, "
    "bowler_extras int, out_type string, caught boolean, bowled boolean, run_out boolean, "
    "lbw boolean, retired_hurt boolean, stumped boolean, caught_and_bowled boolean, "
    "hit_wicket boolean, obstructingfeild boolean, bowler_wicket boolean, match_date date, "
    "season int, striker bigint, non_striker bigint, bowler bigint, player_out bigint, "
    "fielders bigint, striker_match_sk bigint, strikersk bigint, nonstriker_match_sk bigint, "
    "nonstriker_sk bigint, fielder_match_sk bigint, fielder_sk bigint, bowler_match_sk bigint, "
    "bowler_sk bigint, playerout_match_sk bigint, battingteam_sk int, bowlingteam_sk int, "
    "keeper_catch boolean, player_out_sk bigint, matchdatesk date"
)

# Matches: one row per match.
MATCHES_DDL = (
    "match_sk bigint, match_id bigint, team1 string, team2 string, match_date date, "
    "season_year int, venue_name string, city_name string, country_name string, "
    "toss_winner string, match_winner string, toss_name string, win_type string, "
    "outcome_type string, manofmatch string, win_margin int, country_id int"
)

# Players: one row per player.
PLAYER_DDL = (
    "player_sk bigint, player_id bigint, player_name string, dob date, batting_hand string, "
    "bowling_skill string, country_name string"
)

# Appearances: one row per player per match.
PLAYER_MATCH_DDL = (
    "player_match_sk bigint, playermatch_key decimal(10,2), match_id bigint, player_id bigint, "
    "player_name string, dob date, batting_hand string, bowling_skill string, "
    "country_name string, role_desc string, player_team string, opposit_team string, "
    "season_year int, is_manofthematch boolean, age_as_on_match int, "
    "isplayers_team_won boolean, batting_status string, bowling_status string, "
    "player_captain string, opposit_captain string, player_keeper string, opposit_keeper string"
)

# Franchises.
TEAM_DDL = "team_sk int, team_id int, team_name string"

# Raw text of match CSV files, one row per physical line.
MATCH_CSV_LINES_DDL = "file_name string, line_no bigint, line string"


_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "decimal(10,2)": DecimalType(10, 2),
}


def _schema(ddl: str) -> StructType:
    """All-nullable struct from the ``name type, ...`` lists above."""
    fields = []
    for item in ddl.split(", "):
        name, type_name = item.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


BALL_BY_BALL = _schema(BALL_BY_BALL_DDL)
MATCHES = _schema(MATCHES_DDL)
PLAYER = _schema(PLAYER_DDL)
PLAYER_MATCH = _schema(PLAYER_MATCH_DDL)
TEAM = _schema(TEAM_DDL)
MATCH_CSV_LINES = _schema(MATCH_CSV_LINES_DDL)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "ball_by_ball": BALL_BY_BALL,
    "matches": MATCHES,
    "player": PLAYER,
    "player_match": PLAYER_MATCH,
    "team": TEAM,
}

ALL_SCHEMAS: dict[str, StructType] = {**SOURCE_SCHEMAS, "match_csv_lines": MATCH_CSV_LINES}

# Column names, in declared order, of the enriched tables.
ENRICHED_COLUMNS: dict[str, list[str]] = {
    "ball_by_ball": BALL_BY_BALL.fieldNames() + ["running_total_runs", "high_impact"],
    "matches": MATCHES.fieldNames()
    + ["year", "month", "dayofmonth", "win_margin_category", "toss_match_winner"],
    "player": PLAYER.fieldNames() + ["batting_style"],
    "player_match": PLAYER_MATCH.fieldNames() + ["veteran_status", "years_since_debut"],
    "team": TEAM.fieldNames(),
}

# The grain of a delivery: rows equal on these columns are copies of one ball.
DELIVERY_GRAIN = ["match_id", "innings_no", "over_id", "ball_id"]
