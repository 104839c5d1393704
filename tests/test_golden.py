"""Transforms and reports on the hand-made league, where every expected value is worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from matchlytics.operators.careers import bowler_pressure_index
from matchlytics.schemas import BALL_BY_BALL
from matchlytics.operators import enrich as E
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def by_ball(df, *cols):
    ordered = df.orderBy("match_id", "innings_no", "over_id", "ball_id")
    return rows(ordered, *cols)


def test_legal_deliveries_drop_extras_and_null_flags(tables):
    legal = E.legal_deliveries(tables.ball_by_ball)
    assert by_ball(legal, "match_id", "innings_no", "over_id", "ball_id") == [
        (10, 1, 1, 1), (10, 1, 1, 3), (10, 1, 7, 1), (10, 2, 6, 1), (11, 1, 1, 1),
    ]


def test_innings_totals(tables):
    out = E.innings_totals(E.legal_deliveries(tables.ball_by_ball)).orderBy("match_id", "innings_no")
    assert rows(out, "match_id", "innings_no", "total_runs") == [(10, 1, 7), (10, 2, 2), (11, 1, 4)]
    assert [r["average_runs"] for r in out.collect()] == pytest.approx([7 / 3, 2.0, 4.0])


def test_running_total_is_end_of_over_total(tables):
    out = E.enrich_ball_by_ball(tables.ball_by_ball)
    assert by_ball(out, "running_total_runs") == [(7,), (7,), (7,), (2,), (4,)]


def test_high_impact_never_null_and_plain_six_is_false(tables):
    out = E.enrich_ball_by_ball(tables.ball_by_ball)
    assert by_ball(out, "high_impact") == [(False,), (False,), (True,), (True,), (False,)]


def test_match_enrichment(tables):
    out = E.enrich_match(tables.matches).orderBy("match_id")
    assert rows(out, "year", "month", "dayofmonth") == [(2016, 4, 9), (2017, 5, 21), (None, None, None)]
    assert rows(out, "win_margin_category") == [("high",), ("medium",), ("low",)]
    assert rows(out, "toss_match_winner") == [("Yes",), ("No",), ("No",)]


def test_player_enrichment(tables):
    out = E.enrich_player(tables.player).orderBy("player_id")
    assert rows(out, "player_name") == [("a oneil",), ("b zo",), ("cdee",)]
    assert rows(out, "batting_hand", "bowling_skill") == [
        ("Left-hand bat", "unknown"), ("unknown", "Legbreak"), ("left-hand bat", "Right-arm fast"),
    ]
    assert rows(out, "batting_style") == [("Left-Handed",), ("Right-Handed",), ("Right-Handed",)]


def test_appearance_enrichment_with_pinned_date(tables):
    out = E.enrich_player_match(tables.player_match, as_of=dt.date(2024, 1, 1)).orderBy("player_match_sk")
    assert rows(out, "veteran_status") == [
        ("Veteran",), ("Non-Veteran",), ("Non-Veteran",), ("Veteran",), ("Veteran",),
    ]
    assert rows(out, "years_since_debut") == [(8,), (8,), (8,), (7,), (7,)]


def test_bowler_pressure_index(spark):
    """Balls made up for the test: a copy, an unknown wide and a super over among them."""
    names = BALL_BY_BALL.fieldNames()
    balls = [
        dict(over_id=1, ball_id=1, wides=0, noballs=0, runs_scored=0, extra_runs=0),
        dict(over_id=1, ball_id=1, wides=0, noballs=0, runs_scored=0, extra_runs=0),
        dict(over_id=6, ball_id=1, wides=0, noballs=0, runs_scored=4, extra_runs=0),
        dict(over_id=7, ball_id=1, wides=None, noballs=0, runs_scored=6, extra_runs=0),
        dict(over_id=1, ball_id=1, wides=0, noballs=0, runs_scored=6, extra_runs=0, innings_no=3),
    ]
    rows = [{"match_id": 1, "innings_no": 1, "bowler": 9} | ball for ball in balls]
    frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], BALL_BY_BALL)
    assert sorted(map(tuple, bowler_pressure_index(frame).collect())) == [
        (9, "middle", 0, 0, None, 1),
        (9, "powerplay", 2, 1, 0.5, 1),
    ]
