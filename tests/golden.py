"""A tiny hand-made league, invented for the tests, that exercises the NULL and join traps.

Columns not listed are NULL.  Delivery rows, in order:
1 legal; 2 a no-ball (dropped); 3 legal with a NULL wicket flag; 4 a wicket in over 7;
5 legal with 5 extras; 6 a wide with a stumping (dropped); 7 legal with the
placeholder dismissal text; 8 a NULL wides flag (dropped).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchlytics.schemas import BALL_BY_BALL, MATCHES, PLAYER, PLAYER_MATCH, TEAM
from matchlytics.sources.tables import Tables


def _frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


TEAMS = [
    {"team_sk": 0, "team_id": 1, "team_name": "Alpha"},
    {"team_sk": 1, "team_id": 2, "team_name": "Beta"},
]

PLAYERS = [
    {"player_sk": 1, "player_id": 1, "player_name": "A. O'Neil", "batting_hand": "Left-hand bat"},
    {"player_sk": 2, "player_id": 2, "player_name": "B Zoë", "bowling_skill": "Legbreak"},
    {
        "player_sk": 3,
        "player_id": 3,
        "player_name": "C-Dee",
        "batting_hand": "left-hand bat",
        "bowling_skill": "Right-arm fast",
    },
]

MATCH_ROWS = [
    dict(match_sk=1, match_id=10, team1="Alpha", team2="Beta", match_date=dt.date(2016, 4, 9),
         season_year=2016, venue_name="North", toss_winner="Alpha", match_winner="Alpha",
         toss_name="bat", win_margin=100, win_type="runs", outcome_type="Result"),
    dict(match_sk=2, match_id=11, team1="Alpha", team2="Beta", match_date=dt.date(2017, 5, 21),
         season_year=2017, venue_name="North", toss_winner="Beta", match_winner="Alpha",
         toss_name="field", win_margin=50, win_type="runs", outcome_type="Result"),
    dict(match_sk=3, match_id=12, team1="Alpha", team2="Beta", match_date=None, season_year=2017,
         venue_name="South", toss_winner="Alpha", match_winner=None, toss_name=None,
         win_margin=None, win_type="No Result", outcome_type="No Result"),
]

APPEARANCES = [
    dict(player_match_sk=1, match_id=10, player_id=1, player_team="Alpha", opposit_team="Beta",
         season_year=2016, age_as_on_match=35),
    dict(player_match_sk=2, match_id=10, player_id=2, player_team="Beta", opposit_team="Alpha",
         season_year=2016, age_as_on_match=34),
    dict(player_match_sk=3, match_id=10, player_id=3, player_team="Beta", opposit_team="Alpha",
         season_year=2016, age_as_on_match=None),
    dict(player_match_sk=4, match_id=11, player_id=1, player_team="Alpha", opposit_team="Beta",
         season_year=2017, age_as_on_match=36),
    dict(player_match_sk=5, match_id=11, player_id=2, player_team="Beta", opposit_team="Alpha",
         season_year=2017, age_as_on_match=35),
]


def _ball(match_id, innings, over, ball, team, position, striker, bowler, runs, extras, wides,
          noballs, out_type, wicket):
    return dict(match_id=match_id, innings_no=innings, over_id=over, ball_id=ball,
                team_batting=team, striker_batting_position=position, striker=striker,
                non_striker=3, bowler=bowler, runs_scored=runs, extra_runs=extras, wides=wides,
                noballs=noballs, out_type=out_type, bowler_wicket=wicket)


DELIVERIES = [
    _ball(10, 1, 1, 1, "Alpha", 1, 1, 2, 6, 0, 0, 0, None, False),
    _ball(10, 1, 1, 2, "Alpha", 1, 1, 2, 4, 1, 0, 1, None, False),
    _ball(10, 1, 1, 3, "Alpha", 1, 1, 2, 1, 0, 0, 0, None, None),
    _ball(10, 1, 7, 1, "Alpha", 1, 1, 3, 0, 0, 0, 0, "caught", True),
    _ball(10, 2, 6, 1, "Beta", 1, 2, 1, 2, 5, 0, 0, None, False),
    _ball(10, 2, 6, 2, "Beta", 1, 2, 1, 0, 1, 1, 0, "stumped", True),
    _ball(11, 1, 1, 1, "Alpha", 1, 1, 2, 4, 0, 0, 0, "Not Applicable", False),
    _ball(11, 1, 1, 2, "Alpha", 1, 1, 2, 3, 0, None, 0, None, False),
]


def golden_tables(spark: SparkSession) -> Tables:
    return Tables(
        ball_by_ball=_frame(spark, BALL_BY_BALL, DELIVERIES),
        matches=_frame(spark, MATCHES, MATCH_ROWS),
        player=_frame(spark, PLAYER, PLAYERS),
        player_match=_frame(spark, PLAYER_MATCH, APPEARANCES),
        team=_frame(spark, TEAM, TEAMS),
    )
