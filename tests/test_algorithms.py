"""PageRank, Elo, sketches and models against brute force or their stated quality bars."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlytics.operators import approx as A
from matchlytics.operators import graph as G
from matchlytics.operators import models as M
from matchlytics.operators import ratings as RT
from matchlytics.sources.tables import read_table


def numpy_pagerank(edges: list[tuple[int, int, float]], d: float = 0.85) -> dict[int, float]:
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, 0.0, r).sum()
        nxt = (1 - d) / n + d * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) + spread / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {v: r[index[v]] for v in nodes}


def test_pagerank_matches_dense_power_iteration(spark):
    # Made up for the test: a small weighted graph with a dangling node (4) and a self loop.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 4, 1.0), (5, 4, 2.0), (5, 5, 1.0), (1, 3, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, w double")
    got = {r.id: r.rank for r in G.pagerank(spark, df).collect()}
    want = numpy_pagerank(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_team_strengths_solve_the_likelihood(spark, sf001):
    """At the most probable strengths, each team's expected wins equal its actual ones."""
    matches = read_table(spark, sf001, "matches")
    fitted = {r.team: r for r in RT.team_strengths(matches).collect()}
    games = [m for m in matches.distinct().collect() if m.team1 != m.team2 and m.match_winner in (m.team1, m.team2)]
    expected = {team: 2 * r.strength / (r.strength + 1) for team, r in fitted.items()}
    for m in games:
        total = fitted[m.team1].strength + fitted[m.team2].strength
        for team in (m.team1, m.team2):
            expected[team] += fitted[team].strength / total
    assert sum(r.wins for r in fitted.values()) == len(games)
    for team, r in fitted.items():
        assert expected[team] == pytest.approx(r.wins + 1, abs=1e-6)


@pytest.mark.parametrize("matches", [1, 1000, 1_000_000])
def test_team_strengths_of_long_histories_converge(matches):
    wins = np.array([[0, 3, 2, 0], [1, 0, 4, 0], [2, 1, 0, 0], [1, 2, 1, 0]]) * float(matches)
    strength = RT.fit_strengths(wins)
    expected = (wins + wins.T) * strength[:, None] / (strength[:, None] + strength)
    assert expected.sum(axis=1) + 2 * strength / (strength + 1) == pytest.approx(wins.sum(axis=1) + 1, rel=1e-9)


def test_fits_that_do_not_converge_are_errors(spark):
    with pytest.raises(RuntimeError):
        RT.fit_strengths(np.array([[0.0, 9.0], [1.0, 0.0]]), max_steps=2)
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 5.0)], "src bigint, dst bigint, w double")
    with pytest.raises(RuntimeError):
        G.pagerank(spark, edges, max_iterations=3)

def test_distinct_batters_within_five_percent(spark, sf001):
    b, m = read_table(spark, sf001, "ball_by_ball"), read_table(spark, sf001, "matches")
    got = {r.venue_name: r.distinct_batters for r in A.approx_distinct_batters_by_venue(b, m).collect()}
    exact = b.join(m, "match_id").groupBy("venue_name").agg(F.count_distinct("striker").alias("n"))
    for r in exact.collect():
        assert abs(got[r.venue_name] - r.n) <= 0.05 * r.n


def test_innings_quantiles_within_rank_bound(spark, sf001):
    b = read_table(spark, sf001, "ball_by_ball")
    got = {r.season: r for r in A.approx_innings_total_quantiles(b).collect()}
    d = b.where(F.col("innings_no").isin(1, 2)).dropDuplicates(["match_id", "innings_no", "over_id", "ball_id"])
    totals = d.groupBy("match_id", "innings_no").agg(
        F.max("season").alias("season"),
        F.sum(F.coalesce("runs_scored", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))).alias("t"),
    ).collect()
    by_season: dict[int, list[int]] = {}
    for r in totals:
        by_season.setdefault(r.season, []).append(r.t)
    for season, values in by_season.items():
        values.sort()
        n = len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            value = getattr(got[season], name)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (season, name)


def test_frequent_strikers(spark, sf001):
    b = read_table(spark, sf001, "ball_by_ball")
    total = b.count()
    exact = {r.striker: r["count"] / total for r in b.groupBy("striker").count().collect()}
    got = {r.striker: r.share for r in A.approx_frequent_strikers(b).collect()}
    assert {s for s, v in exact.items() if v >= 0.01} <= got.keys()
    assert all(exact[s] >= 0.009 and abs(got[s] - exact[s]) <= 0.001 for s in got)


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_win_probability_beats_the_base_rate(spark, sf01):
    matches, b = read_table(spark, sf01, "matches"), read_table(spark, sf01, "ball_by_ball")
    p = {r.match_id: r.p_team1_win for r in M.match_win_probability(matches, b).collect()}
    decided = matches.dropDuplicates().where(F.col("match_winner").isin(F.col("team1"), F.col("team2")))
    train = decided.where(F.col("season_year").between(2008, 2015))
    rate = train.where(F.col("match_winner") == F.col("team1")).count() / train.count()
    scored = decided.where(F.col("season_year").between(2016, 2017)).select(
        "match_id", (F.col("match_winner") == F.col("team1")).alias("y")
    ).distinct().collect()
    assert len(scored) >= 300 and {r.match_id for r in scored} == p.keys()

    def loss(prob, y):
        prob = min(max(prob, 1e-12), 1 - 1e-12)
        return -math.log(prob if y else 1 - prob)

    model = sum(loss(p[r.match_id], r.y) for r in scored) / len(scored)
    base = sum(loss(rate, r.y) for r in scored) / len(scored)
    assert all(0.0 <= v <= 1.0 for v in p.values())
    assert model <= base


def test_chase_probabilities_beat_the_base_rate(spark, sf01):
    matches, b = read_table(spark, sf01, "matches"), read_table(spark, sf01, "ball_by_ball")
    decided = matches.dropDuplicates().where(F.col("win_type").isin("runs", "wickets"))
    decided = decided.select("match_id", "season_year", (F.col("win_type") == "wickets").alias("won")).distinct()
    overs = b.where("innings_no = 2").select("match_id", "over_id").distinct().join(decided, "match_id").collect()
    train = [r.won for r in overs if 2008 <= r.season_year <= 2015]
    scored = {(r.match_id, r.over_id): r.won for r in overs if 2016 <= r.season_year <= 2017}
    p = {(r.match_id, r.over_id): r.p_chase_win for r in M.chase_win_probability(matches, b).collect()}
    assert p.keys() == scored.keys() and len({m for m, _ in p}) >= 300

    def loss(prob, won):
        return -math.log(max(prob if won else 1 - prob, 1e-12))

    model = sum(loss(p[k], won) for k, won in scored.items())
    base = sum(loss(sum(train) / len(train), won) for won in scored.values())
    print("log loss against the base rate:", model / base)
    assert model <= 0.95 * base


def test_chase_probabilities_see_nothing_of_the_future(spark, sf001):
    matches, b = read_table(spark, sf001, "matches"), read_table(spark, sf001, "ball_by_ball")
    later = (F.col("season") >= 2016) & (F.col("innings_no") == 2) & (F.col("over_id") > 8)
    changed = b.withColumn("runs_scored", F.when(later, 6).otherwise(F.col("runs_scored")))
    scored = F.col("season_year") >= 2016
    results = {"match_winner": "team1", "win_margin": "1", "manofmatch": "'nobody'", "outcome_type": "'Result'"}
    hidden = matches.withColumns({c: F.when(scored, F.expr(v)).otherwise(F.col(c)) for c, v in results.items()})
    hidden = hidden.withColumn("win_type", F.when(scored & F.col("win_type").isin("runs", "wickets"), "runs").otherwise(F.col("win_type")))

    def early(m, d):
        return {(r.match_id, r.over_id): r.p_chase_win for r in M.chase_win_probability(m, d).where("over_id <= 8").collect()}

    assert early(hidden, changed) == pytest.approx(early(matches, b), abs=1e-9)


def test_first_innings_forecast_beats_the_mean(spark, sf01):
    b = read_table(spark, sf01, "ball_by_ball")
    feats = M.first_innings_features(b).collect()
    train = [r.total for r in feats if 2008 <= r.season <= 2015]
    truth = {r.match_id: r.total for r in feats if 2016 <= r.season <= 2017}
    got = {r.match_id: r.predicted_total for r in M.first_innings_total_forecast(b).collect()}
    assert got.keys() == truth.keys() and len(truth) >= 300
    mean = sum(train) / len(train)
    mae = sum(abs(got[k] - v) for k, v in truth.items()) / len(truth)
    base = sum(abs(mean - v) for v in truth.values()) / len(truth)
    assert mae <= 0.95 * base


def test_role_clusters_cover_every_player_once(spark, sf001):
    b, p = read_table(spark, sf001, "ball_by_ball"), read_table(spark, sf001, "player")
    out = M.player_role_clusters(b, p)
    ids = b.select(F.col("striker").alias("i")).union(b.select(F.col("bowler").alias("i"))).distinct().count()
    assert out.count() == out.select("player_id").distinct().count() == ids
    assert {r.role for r in out.select("role").distinct().collect()} <= {"batter", "bowler", "all-rounder"}


def test_dismissal_rank_matches_dense_power_iteration_on_the_tables(spark, sf0001):
    b = read_table(spark, sf0001, "ball_by_ball")
    edges = [(r.src, r.dst, float(r.w)) for r in G.dismissal_edges(b).collect()]
    want = numpy_pagerank(edges)
    got = {r.player_id: r.rank for r in G.dismissal_network_rank(spark, b).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
