"""Player, team and quality reports on a made-up match, with rows worked out by hand.

Innings 1 of match 1 (season 2016), Alpha batting, players 1 and 2 in, 9 bowling:

====  ======  ====  ================================================
ball  striker runs  what happened
====  ======  ====  ================================================
1.1   1       4     recorded twice
1.2   1       0     wide, one extra
1.3   1       6
1.4   1       0     player 1 bowled
2.1   3       1     bowler 8; the wides flag is NULL
2.2   2       0     player 3 run out, off bowler 8
16.1  2       6     bowler 9
====  ======  ====  ================================================

Innings 2: player 8 scores 2 and 4 off player 2, one ball each in overs 1 and 2.
"""

from __future__ import annotations

import datetime as dt

import pytest

from matchlytics.operators import careers as C
from matchlytics.operators import innings as I
from matchlytics.operators import quality as Q
from matchlytics.operators import records as REC
from matchlytics.operators import run_value as RV
from matchlytics.operators import teams as T
from matchlytics.schemas import BALL_BY_BALL, MATCHES, PLAYER, PLAYER_MATCH, TEAM
from tests.golden import _frame


def ball(innings, over, number, striker, non_striker, bowler, runs, **more):
    return dict(match_id=1, season=2016, innings_no=innings, over_id=over, ball_id=number, striker=striker,
                non_striker=non_striker, bowler=bowler, runs_scored=runs, team_batting="Alpha" if innings == 1 else "beta ",
                team_bowling="Beta" if innings == 1 else "Alpha") | dict(
                    extra_runs=0, wides=0, noballs=0, bowler_wicket=False) | more


FIRST = ball(1, 1, 1, 1, 2, 9, 4)
BALLS = [
    FIRST,
    FIRST,
    ball(1, 1, 2, 1, 2, 9, 0, wides=1, extra_runs=1),
    ball(1, 1, 3, 1, 2, 9, 6),
    ball(1, 1, 4, 1, 2, 9, 0, player_out=1, bowler_wicket=True, out_type="bowled"),
    ball(1, 2, 1, 3, 2, 8, 1, wides=None),
    ball(1, 2, 2, 2, 3, 8, 0, player_out=3, bowler_wicket=None, out_type="run out"),
    ball(1, 16, 1, 2, 4, 9, 6),
    ball(2, 1, 1, 8, 9, 2, 2),
    ball(2, 2, 1, 8, 9, 2, 4),
]


@pytest.fixture(scope="module")
def balls(spark):
    return _frame(spark, BALL_BY_BALL, BALLS)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_career_batting(balls):
    out = C.player_career_batting(balls)
    assert found(out, "player_id", "runs", "balls_faced", "dismissals", "fours", "sixes", "matches") == [
        (1, 10, 3, 1, 1, 1, 1), (2, 6, 2, 0, 0, 1, 1), (3, 1, 1, 1, 0, 0, 1), (8, 6, 2, 0, 1, 0, 1),
    ]


def test_career_bowling(balls):
    out = C.player_career_bowling(balls)
    # A NULL wides flag makes 2.1 no legal ball, though its run counts.
    assert found(out, "bowler", "balls", "runs_conceded", "wickets", "matches") == [
        (2, 2, 6, 0, 1), (8, 1, 1, 0, 1), (9, 4, 17, 1, 1),
    ]


def test_partnerships(balls):
    out = I.batting_partnerships(balls)
    assert found(out, "innings_no", "partnership_no", "runs", "balls", "batter_low", "batter_high", "unbroken") == [
        (1, 1, 11, 3, 1, 2, False), (1, 2, 1, 1, 2, 3, False), (1, 3, 6, 1, 2, 4, True), (2, 1, 6, 2, 8, 9, True),
    ]


def test_highest_partnerships(balls):
    out = REC.highest_partnerships_by_wicket(balls)
    assert found(out, "season", "partnership_no", "runs", "innings_no", "batter_low", "batter_high") == [
        (2016, 1, 11, 1, 1, 2), (2016, 2, 1, 1, 2, 3), (2016, 3, 6, 1, 2, 4),
    ]


def test_highest_partnerships_keep_ties(spark):
    tied = _frame(spark, BALL_BY_BALL, [ball(1, 1, 1, 1, 2, 9, 4), ball(2, 1, 1, 8, 9, 2, 4)])
    assert found(REC.highest_partnerships_by_wicket(tied), "innings_no", "runs") == [(1, 4), (2, 4)]


def test_bowler_spells_split_after_a_long_gap(balls):
    out = REC.bowler_spells(balls)
    assert found(out, "innings_no", "bowler", "spell_no", "first_over", "last_over", "overs", "balls", "runs_conceded") == [
        (1, 8, 1, 2, 2, 1, 1, 1), (1, 9, 1, 1, 1, 1, 3, 11), (1, 9, 2, 16, 16, 1, 1, 6), (2, 2, 1, 1, 2, 2, 2, 6),
    ]


def test_death_over_batting(balls):
    out = C.death_over_batting(balls)
    assert [tuple(r[c] for c in ("striker", "season", "balls", "runs", "sixes")) for r in out.collect()] == [
        (2, 2016, 1, 6, 1)
    ]


def test_delivery_duplicates(balls):
    assert Q.delivery_duplicates(balls).count() == 1


def test_team_names_that_only_match_when_folded(spark, balls):
    teams = _frame(spark, TEAM, [{"team_id": 1, "team_name": "Alpha"}, {"team_id": 2, "team_name": "Beta"}])
    assert found(Q.team_name_conformance(balls, teams), "team_batting", "rows", "canonical") == [("beta ", 2, "Beta")]


def test_shared_names(spark):
    names = [(1, "A. Bee"), (2, "A Bee"), (2, "A Bee"), (3, "Cee"), (4, None), (5, "李"), (6, "王")]
    players = _frame(spark, PLAYER, [{"player_id": i, "player_name": n} for i, n in names])
    assert found(Q.name_collisions(players), "player_name", "id_count", "player_ids") == [
        ("", 2, [5, 6]), ("a bee", 2, [1, 2]),
    ]
    assert found(Q.name_collision_ids(players), "player_name", "player_id", "id_count") == [
        ("", 5, 2), ("", 6, 2), ("a bee", 1, 2), ("a bee", 2, 2),
    ]


def match(number, team1, team2, winner, **more):
    return dict(match_id=number, team1=team1, team2=team2, match_winner=winner, season_year=2016,
                match_date=dt.date(2016, 4, number), toss_winner=team1, toss_name="bat", win_type="runs",
                win_margin=5, venue_name="North") | more


def test_match_contradictions(spark):
    rows = [
        match(1, "Alpha", "Beta", "Alpha"),
        match(2, "Alpha", "Beta", "Gamma"),
        match(3, "Alpha", "Alpha", None, toss_winner=None),
        match(4, "Alpha", "Beta", "Beta", win_type="wickets", win_margin=11),
        match(5, "Alpha", "Beta", "Beta", win_margin=None),
        match(6, "Alpha", "Beta", "Beta", season_year=2015),
    ]
    assert found(Q.match_result_consistency(_frame(spark, MATCHES, rows)), "match_id", "issue") == [
        (2, "winner_not_playing"), (3, "same_teams"), (4, "wicket_margin_over_10"), (5, "margin_missing"),
        (6, "date_season_mismatch"),
    ]


@pytest.fixture(scope="module")
def season(spark):
    """Three matches: one recorded twice, one won by the side that chased, one without a result."""
    first = match(1, "Alpha", "Beta", "Alpha")
    chased = match(2, "Beta", "Alpha", "Alpha", toss_name="bat", win_type="wickets", win_margin=8)
    washed_out = match(3, "Alpha", "Beta", None, toss_name=None, win_type="No Result", win_margin=None)
    return _frame(spark, MATCHES, [first, first, chased, washed_out])


def test_standings(season):
    assert found(T.team_season_standings(season), "season_year", "team", "played", "won", "lost", "no_decision") == [
        (2016, "Alpha", 3, 2, 0, 1), (2016, "Beta", 3, 0, 2, 1),
    ]


def test_head_to_head(season):
    out = T.head_to_head_records(season)
    assert found(out, "team_a", "team_b", "matches", "team_a_wins", "team_b_wins", "no_decision") == [
        ("Alpha", "Beta", 3, 2, 0, 1)
    ]


def test_tosses(season):
    out = T.venue_toss_decisions(season)
    assert found(out, "venue_name", "toss_name", "matches", "toss_winner_won", "win_pct") == [("North", "bat", 2, 1, 50.0)]
    out = T.toss_decision_trends(season)
    assert found(out, "season_year", "tosses", "field_choices", "field_pct", "toss_winner_won") == [(2016, 2, 0, 0.0, 1)]


def test_chasing_and_margins(season):
    out = T.venue_chasing_bias(season)
    assert found(out, "venue_name", "results", "batting_first_wins", "chasing_wins") == [("North", 2, 1, 1)]
    out = T.win_margin_bands_by_type(season)
    assert found(out, "win_type", "band", "matches") == [("runs", "low", 1), ("wickets", "high", 1)]


def test_appearances(spark):
    def appearance(match_id, player, team, **more):
        return dict(match_id=match_id, player_id=player, player_team=team, season_year=2016) | more

    led = appearance(1, 7, "Alpha", role_desc="Captain", isplayers_team_won=True, age_as_on_match=35, is_manofthematch=True)
    rows = [
        led,
        led,
        appearance(2, 7, "Alpha", role_desc="CaptainKeeper", isplayers_team_won=None, age_as_on_match=None),
        appearance(3, 7, "Beta", role_desc="Player", isplayers_team_won=True, age_as_on_match=36),
        appearance(1, 8, None, role_desc=None, age_as_on_match=20),
    ]
    squad = _frame(spark, PLAYER_MATCH, rows)
    assert found(T.captain_records(squad), "player_id", "matches", "wins", "win_pct") == [(7, 2, 1, 50.0)]
    assert found(T.player_of_match_awards(squad), "player_id", "awards", "seasons") == [(7, 1, 1)]
    assert found(T.player_team_history(squad), "player_id", "season_year", "teams", "appearances") == [
        (7, 2016, ["Alpha", "Beta"], 3), (8, 2016, [], 1),
    ]
    assert found(T.squad_age_profile(squad), "player_team", "appearances", "mean_age", "veterans") == [
        ("Alpha", 2, 35.0, 1), ("Beta", 1, 36.0, 1), (None, 1, 20.0, 0),
    ]


def test_milestones(spark):
    runs = [48, 0, 1, 0, 7, None, 95, 1]  # after each ball: 48, 48, 49, 49, 56, 56, 151, 152
    balls = [ball(1, 1 + n // 4, n, 1, 2, 9, scored, wides=int(n == 1)) for n, scored in enumerate(runs)]
    balls += [balls[4], ball(2, 1, 1, 1, 2, 9, 50, wides=None), ball(2, 1, 2, 3, 2, 9, 49)]
    out = REC.batting_milestones(_frame(spark, BALL_BY_BALL, balls))
    assert found(out, "innings_no", "striker", "milestone", "balls", "final_score") == [
        (1, 1, 100, 6, 152), (1, 1, 150, 6, 152), (1, 1, 50, 4, 152), (2, 1, 50, 1, 50),
    ]


def test_run_values(spark):
    # Two innings of one over.  Both expect 4 runs at the start; after a wicket, 1 run.
    balls = [ball(1, 1, 1, 1, 2, 9, 0, player_out=1), ball(1, 1, 2, 3, 2, 9, 1)]
    balls += [ball(1, 1, 1, 1, 2, 8, 4, extra_runs=3) | {"match_id": 2}, balls[0]]
    out = RV.player_run_value(_frame(spark, BALL_BY_BALL, balls))
    assert found(out, "player_id", "batting_value", "bowling_value", "balls_batted", "balls_bowled") == [
        (1, 0.0, 0.0, 2, 0), (3, 0.0, 0.0, 1, 0), (8, 0.0, -3.0, 0, 1), (9, 0.0, 3.0, 0, 2),
    ]
