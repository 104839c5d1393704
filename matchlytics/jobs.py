"""Runnable jobs: each takes a Spark session and the base URI of the source tables.

These are the library's entry points for schedulers and the command line.
Each job scans the tables it needs under ``base`` (see
:func:`matchlytics.sources.tables.table_path`), runs one report or transform
and returns the result as a lazy DataFrame; nothing is collected.  Jobs that
write (publishing, streaming) put their output under the session's shared
checkpoint folder, ``spark.checkpoint.dir``, unless given a location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from matchlytics.operators import approx as A
from matchlytics.operators import careers as C
from matchlytics.operators import enrich as E
from matchlytics.operators import graph as G
from matchlytics.operators import innings as I
from matchlytics.operators import models as M
from matchlytics.operators import quality as Q
from matchlytics.operators import ratings as RT
from matchlytics.operators import records as REC
from matchlytics.operators import reports as R
from matchlytics.operators import run_value as RV
from matchlytics.operators import spelling as SP
from matchlytics.operators import teams as T
from matchlytics.plans import aligned as AL
from matchlytics.plans import league as L
from matchlytics.schemas import ALL_SCHEMAS, BALL_BY_BALL
from matchlytics.session import fresh_location
from matchlytics.sources.csv_files import cell_rejections
from matchlytics.sources.tables import load_tables, read_table
from matchlytics.streaming import live as S

# Reference date that makes ``years_since_debut`` reproducible.
PINNED_AS_OF = "2024-01-01"


# ----------------------------------------------------------------- enrichment


def enrich_ball_by_ball(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_ball_by_ball(read_table(spark, base, "ball_by_ball"))


def enrich_match(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_match(read_table(spark, base, "matches"))


def enrich_player(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_player(read_table(spark, base, "player"))


def enrich_player_match(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_player_match(read_table(spark, base, "player_match"), as_of=PINNED_AS_OF)


def legal_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return E.legal_deliveries(read_table(spark, base, "ball_by_ball"))


def running_total_runs(spark: SparkSession, base: str) -> DataFrame:
    return E.running_total_runs(E.legal_deliveries(read_table(spark, base, "ball_by_ball")))


def high_impact_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return E.high_impact_deliveries(running_total_runs(spark, base))


def match_date_parts(spark: SparkSession, base: str) -> DataFrame:
    return E.match_date_parts(read_table(spark, base, "matches"))


def win_margin_category(spark: SparkSession, base: str) -> DataFrame:
    return E.win_margin_category(read_table(spark, base, "matches"))


def toss_match_winner(spark: SparkSession, base: str) -> DataFrame:
    return E.toss_match_winner(read_table(spark, base, "matches"))


def normalize_player_names(spark: SparkSession, base: str) -> DataFrame:
    return E.normalize_player_names(read_table(spark, base, "player"))


def fill_player_defaults(spark: SparkSession, base: str) -> DataFrame:
    return E.fill_player_defaults(read_table(spark, base, "player"))


def batting_style(spark: SparkSession, base: str) -> DataFrame:
    return E.batting_style(E.fill_player_defaults(read_table(spark, base, "player")))


def veteran_status(spark: SparkSession, base: str) -> DataFrame:
    return E.veteran_status(read_table(spark, base, "player_match"))


def years_since_debut(spark: SparkSession, base: str) -> DataFrame:
    return E.years_since_debut(read_table(spark, base, "player_match"), as_of=PINNED_AS_OF)


def innings_totals(spark: SparkSession, base: str) -> DataFrame:
    return E.innings_totals(E.legal_deliveries(read_table(spark, base, "ball_by_ball")))


# -------------------------------------------------------------------- reports


def season_batting_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return R.season_batting_leaderboard(load_tables(spark, base))


def season_batting_by_position(spark: SparkSession, base: str) -> DataFrame:
    return R.season_batting_by_position(load_tables(spark, base))


def season_batting_all_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return R.season_batting_all_deliveries(load_tables(spark, base))


def powerplay_bowling_economy(spark: SparkSession, base: str) -> DataFrame:
    return R.powerplay_bowling_economy(load_tables(spark, base))


def powerplay_true_wickets(spark: SparkSession, base: str) -> DataFrame:
    return R.powerplay_true_wickets(load_tables(spark, base))


def top_economical_bowlers(spark: SparkSession, base: str) -> DataFrame:
    return R.top_economical_bowlers(load_tables(spark, base))


def toss_impact_by_match(spark: SparkSession, base: str) -> DataFrame:
    return R.toss_impact_by_match(load_tables(spark, base))


def toss_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.toss_outcome_counts(load_tables(spark, base))


def team_toss_performance(spark: SparkSession, base: str) -> DataFrame:
    return R.team_toss_performance(load_tables(spark, base))


def team_toss_performance_both_sides(spark: SparkSession, base: str) -> DataFrame:
    return R.team_toss_performance_both_sides(load_tables(spark, base))


def batting_in_wins(spark: SparkSession, base: str) -> DataFrame:
    return R.batting_in_wins(load_tables(spark, base))


def batting_in_wins_per_innings(spark: SparkSession, base: str) -> DataFrame:
    return R.batting_in_wins_per_innings(load_tables(spark, base))


def top_batters_in_wins(spark: SparkSession, base: str) -> DataFrame:
    return R.top_batters_in_wins(load_tables(spark, base))


def venue_scores(spark: SparkSession, base: str) -> DataFrame:
    return R.venue_scores(load_tables(spark, base))


def dismissal_frequency(spark: SparkSession, base: str) -> DataFrame:
    return R.dismissal_frequency(load_tables(spark, base))


def dismissal_frequency_excluding(spark: SparkSession, base: str) -> DataFrame:
    return R.dismissal_frequency_excluding(load_tables(spark, base))


def match_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return R.match_scorecard(load_tables(spark, base))


# ------------------------------------------------------------ player records


def _deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ball_by_ball")


def player_career_batting(spark: SparkSession, base: str) -> DataFrame:
    return C.player_career_batting(_deliveries(spark, base))


def player_career_bowling(spark: SparkSession, base: str) -> DataFrame:
    return C.player_career_bowling(_deliveries(spark, base))


def season_top_scorers_ranked(spark: SparkSession, base: str) -> DataFrame:
    return C.season_top_scorers_ranked(_deliveries(spark, base))


def season_boundaries(spark: SparkSession, base: str) -> DataFrame:
    return C.season_boundaries(_deliveries(spark, base))


def season_summary(spark: SparkSession, base: str) -> DataFrame:
    return C.season_summary(_deliveries(spark, base))


def best_bowling_in_match(spark: SparkSession, base: str) -> DataFrame:
    return C.best_bowling_in_match(_deliveries(spark, base))


def bowler_batter_matchups(spark: SparkSession, base: str) -> DataFrame:
    return C.bowler_batter_matchups(_deliveries(spark, base))


def batter_rolling_form(spark: SparkSession, base: str) -> DataFrame:
    return C.batter_rolling_form(_deliveries(spark, base))


def batting_style_split(spark: SparkSession, base: str) -> DataFrame:
    return C.batting_style_split(_deliveries(spark, base), read_table(spark, base, "player"))


def phase_scoring(spark: SparkSession, base: str) -> DataFrame:
    return C.phase_scoring(_deliveries(spark, base))


def death_over_bowling(spark: SparkSession, base: str) -> DataFrame:
    return C.death_over_bowling(_deliveries(spark, base))


def death_over_batting(spark: SparkSession, base: str) -> DataFrame:
    return C.death_over_batting(_deliveries(spark, base))


def bowler_pressure_index(spark: SparkSession, base: str) -> DataFrame:
    return C.bowler_pressure_index(_deliveries(spark, base))


def extras_by_team_season(spark: SparkSession, base: str) -> DataFrame:
    return C.extras_by_team_season(_deliveries(spark, base))


def keeper_dismissals(spark: SparkSession, base: str) -> DataFrame:
    return C.keeper_dismissals(_deliveries(spark, base))


# -------------------------------------------------------------- team records


def _matches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "matches")


def team_season_standings(spark: SparkSession, base: str) -> DataFrame:
    return T.team_season_standings(_matches(spark, base))


def head_to_head_records(spark: SparkSession, base: str) -> DataFrame:
    return T.head_to_head_records(_matches(spark, base))


def team_win_streaks(spark: SparkSession, base: str) -> DataFrame:
    return T.team_win_streaks(_matches(spark, base))


def venue_toss_decisions(spark: SparkSession, base: str) -> DataFrame:
    return T.venue_toss_decisions(_matches(spark, base))


def toss_decision_trends(spark: SparkSession, base: str) -> DataFrame:
    return T.toss_decision_trends(_matches(spark, base))


def venue_chasing_bias(spark: SparkSession, base: str) -> DataFrame:
    return T.venue_chasing_bias(_matches(spark, base))


def win_margin_bands_by_type(spark: SparkSession, base: str) -> DataFrame:
    return T.win_margin_bands_by_type(_matches(spark, base))


def match_innings_totals(spark: SparkSession, base: str) -> DataFrame:
    return T.match_innings_totals(_deliveries(spark, base), _matches(spark, base))


def venue_par_scores(spark: SparkSession, base: str) -> DataFrame:
    return T.venue_par_scores(_deliveries(spark, base), _matches(spark, base))


def squad_age_profile(spark: SparkSession, base: str) -> DataFrame:
    return T.squad_age_profile(read_table(spark, base, "player_match"))


def captain_records(spark: SparkSession, base: str) -> DataFrame:
    return T.captain_records(read_table(spark, base, "player_match"))


def player_of_match_awards(spark: SparkSession, base: str) -> DataFrame:
    return T.player_of_match_awards(read_table(spark, base, "player_match"))


def player_team_history(spark: SparkSession, base: str) -> DataFrame:
    return T.player_team_history(read_table(spark, base, "player_match"))


# ----------------------------------------------------------- innings sequence


def over_by_over_progression(spark: SparkSession, base: str) -> DataFrame:
    return I.over_by_over_progression(_deliveries(spark, base))


def fall_of_wickets(spark: SparkSession, base: str) -> DataFrame:
    return I.fall_of_wickets(_deliveries(spark, base))


def batting_partnerships(spark: SparkSession, base: str) -> DataFrame:
    return I.batting_partnerships(_deliveries(spark, base))


# ------------------------------------------------------------------ validation


def delivery_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return Q.delivery_duplicates(_deliveries(spark, base))


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    return Q.orphan_references(load_tables(spark, base))


def match_result_consistency(spark: SparkSession, base: str) -> DataFrame:
    return Q.match_result_consistency(_matches(spark, base).dropDuplicates())


def name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return Q.name_collisions(read_table(spark, base, "player"))


def name_collision_ids(spark: SparkSession, base: str) -> DataFrame:
    return Q.name_collision_ids(read_table(spark, base, "player"))


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return Q.column_null_profile({name: read_table(spark, base, name) for name in ALL_SCHEMAS})


def team_name_conformance(spark: SparkSession, base: str) -> DataFrame:
    return Q.team_name_conformance(_deliveries(spark, base), read_table(spark, base, "team"))


# --------------------------------------------------------- raw files and sinks


def csv_cell_rejections(spark: SparkSession, base: str) -> DataFrame:
    return cell_rejections(read_table(spark, base, "match_csv_lines"))


def _run_database() -> str:
    return f"league_{uuid.uuid4().hex[:12]}"


def publish_enriched_tables(
    spark: SparkSession,
    base: str,
    out_root: str | None = None,
    database: str | None = None,
    as_of: str | None = PINNED_AS_OF,
) -> DataFrame:
    """Publish everything; give ``out_root`` and ``database`` to replace an earlier run's tables."""
    out_root = out_root or fresh_location(spark, "publish")
    return L.publish_enriched_tables(spark, base, out_root, database=database or _run_database(), as_of=as_of)


def session_reports(spark: SparkSession, base: str) -> DataFrame:
    return L.session_reports(spark, base, as_of=PINNED_AS_OF)["season_batting_leaderboard"]


def deduplicated_publish(spark: SparkSession, base: str) -> DataFrame:
    return L.deduplicated_publish(spark, base, fresh_location(spark, "distinct"))


# ------------------------------------------------------------------- streaming


def _catch_up(start) -> None:
    """Run the query that ``start`` starts until it has read everything, then once more.

    The second run resumes from the checkpoint and takes what arrived during the first.
    """
    for _ in range(2):
        S.run_until_caught_up(start())


def live_innings_scoreboard(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Scoreboard of every innings; a run with an earlier run's ``root`` carries on from it."""
    root = root or fresh_location(spark, "live_scoreboard")
    board = S.innings_scoreboard(S.read_table_stream(spark, base))
    _catch_up(lambda: S.start_changelog(board, f"{root}/sink", f"{root}/checkpoint"))
    return S.latest_by_key(spark, f"{root}/sink", ["match_id", "innings_no"], board.schema)


def live_dismissal_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Dismissals by kind; a run with an earlier run's ``root`` carries on from it."""
    root = root or fresh_location(spark, "live_dismissals")
    counts = S.dismissal_counts(S.read_table_stream(spark, base))
    _catch_up(lambda: S.start_changelog(counts, f"{root}/sink", f"{root}/checkpoint"))
    return S.latest_by_key(spark, f"{root}/sink", ["out_type"], counts.schema)


def live_delivery_dedup(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every delivery once; a run with an earlier run's ``root`` adds only new ones."""
    root = root or fresh_location(spark, "live_dedup")
    distinct = S.distinct_deliveries_stream(S.read_table_stream(spark, base))
    _catch_up(lambda: S.start_append(distinct, f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema(BALL_BY_BALL).parquet(f"{root}/sink")


# ------------------------------------------------- sketches, graphs and models


def approx_distinct_batters_by_venue(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_distinct_batters_by_venue(_deliveries(spark, base), _matches(spark, base))


def approx_innings_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_innings_total_quantiles(_deliveries(spark, base))


def approx_frequent_strikers(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_frequent_strikers(_deliveries(spark, base))


def dismissal_network_rank(spark: SparkSession, base: str) -> DataFrame:
    return G.dismissal_network_rank(spark, _deliveries(spark, base))


def team_strengths(spark: SparkSession, base: str) -> DataFrame:
    return RT.team_strengths(_matches(spark, base))


def match_win_probability(spark: SparkSession, base: str) -> DataFrame:
    return M.match_win_probability(_matches(spark, base), _deliveries(spark, base))


def first_innings_total_forecast(spark: SparkSession, base: str) -> DataFrame:
    return M.first_innings_total_forecast(_deliveries(spark, base))


def player_role_clusters(spark: SparkSession, base: str) -> DataFrame:
    return M.player_role_clusters(_deliveries(spark, base), read_table(spark, base, "player"))


# --------------------------------------------------------------- innings records


def highest_partnerships_by_wicket(spark: SparkSession, base: str) -> DataFrame:
    return REC.highest_partnerships_by_wicket(_deliveries(spark, base))


def bowler_spells(spark: SparkSession, base: str) -> DataFrame:
    return REC.bowler_spells(_deliveries(spark, base))


def chase_progress(spark: SparkSession, base: str) -> DataFrame:
    return REC.chase_progress(_deliveries(spark, base))


def batting_milestones(spark: SparkSession, base: str) -> DataFrame:
    return REC.batting_milestones(_deliveries(spark, base))


def player_run_value(spark: SparkSession, base: str) -> DataFrame:
    return RV.player_run_value(_deliveries(spark, base))


def chase_win_probability(spark: SparkSession, base: str) -> DataFrame:
    return M.chase_win_probability(_matches(spark, base), _deliveries(spark, base))


def near_match_names(spark: SparkSession, base: str) -> DataFrame:
    t = load_tables(spark, base)
    return SP.near_match_names(t.ball_by_ball, t.matches, t.player, t.team)


def match_aligned_publish(
    spark: SparkSession, base: str, parts: int = 16, database: str | None = None
) -> DataFrame:
    """Publish deliveries and appearances by match, by default into a new database under the shared folder."""
    if database is None:
        database = f"by_match_{uuid.uuid4().hex[:12]}"
        L.ensure_database(spark, database, fresh_location(spark, "by_match"))
    tables = {
        "ball_by_ball": E.enrich_ball_by_ball(read_table(spark, base, "ball_by_ball")),
        "player_match": E.enrich_player_match(read_table(spark, base, "player_match"), as_of=PINNED_AS_OF),
    }
    AL.publish_by_match(spark, tables, database, parts)
    return AL.match_parts(spark, {"ball_by_ball": "deliveries", "player_match": "appearances"}, database, parts)
