"""Physical plans: pushdown, pruning, no Python or Cartesian operators, top-k and pruned joins."""

from __future__ import annotations

import pytest

from matchlytics import jobs
from matchlytics.operators import careers as C
from matchlytics.operators.enrich import enrich
from matchlytics.sources.tables import load_tables, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    jobs.season_batting_leaderboard,
    jobs.season_batting_by_position,
    jobs.powerplay_bowling_economy,
    jobs.toss_impact_by_match,
    jobs.batting_in_wins,
    jobs.venue_scores,
    jobs.dismissal_frequency,
    jobs.team_toss_performance,
    jobs.match_scorecard,
    jobs.top_economical_bowlers,
    jobs.top_batters_in_wins,
    jobs.player_career_batting,
    jobs.batting_partnerships,
    jobs.orphan_references,
    jobs.team_name_conformance,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_python_rows_and_no_cartesian_products(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_legal_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.season_batting_leaderboard(spark, sf001))
    assert "PushedFilters: [IsNotNull(wides), IsNotNull(noballs), EqualTo(wides,0), EqualTo(noballs,0)" in plan
    assert "ReadSchema: struct<match_id:bigint,runs_scored:int,wides:int,noballs:int,striker:bigint>" in plan


def test_deliveries_are_aggregated_before_any_join(spark, sf001):
    plan = jobs.season_batting_leaderboard(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = plan.index("ball_by_ball.parquet")
    partial = plan.rfind("partial_sum(runs_scored", 0, scan)
    assert partial != -1 and "Join" not in plan[partial:scan]


def test_deliveries_are_scanned_once_and_hashed(spark, sf001):
    plan = plan_of(jobs.player_career_batting(spark, sf001))
    assert plan.count("FileScan") == 1
    for job in (jobs.player_career_batting, jobs.phase_scoring, jobs.extras_by_team_season, jobs.keeper_dismissals,
                jobs.batting_partnerships, jobs.highest_partnerships_by_wicket):
        assert "SortAggregate" not in plan_of(job(spark, sf001)), job.__name__


def test_top_k_reports_use_a_bounded_sort(spark, sf001):
    for job in (jobs.top_economical_bowlers, jobs.top_batters_in_wins):
        assert "TakeOrderedAndProject" in plan_of(job(spark, sf001))


def test_rank_cut_is_pushed_below_the_shuffle(spark, sf001):
    plan = plan_of(C.season_top_scorers_ranked(read_table(spark, sf001, "ball_by_ball")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_unused_running_total_is_pruned(spark, sf001):
    enriched = enrich(load_tables(spark, sf001), as_of="2024-01-01")
    counts = enriched.ball_by_ball.groupBy("out_type").count()
    plan = plan_of(counts)
    assert "Window" not in plan and "Join" not in plan
    used = plan_of(enriched.ball_by_ball.select("running_total_runs"))
    assert "Window" in used


def test_best_per_group_cuts_are_pushed_below_the_shuffle(spark, sf001):
    for job in (jobs.highest_partnerships_by_wicket, jobs.best_bowling_in_match):
        assert "WindowGroupLimit" in plan_of(job(spark, sf001))


def test_hot_key_sequences_are_cut_into_blocks(spark, sf001):
    for job in (jobs.batter_rolling_form, jobs.team_win_streaks):
        plan = plan_of(job(spark, sf001))
        assert "Window" in plan and "_block" in plan
