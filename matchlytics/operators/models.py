"""Learned models: match win probability, first-innings forecast and player roles.

Training and scoring run on Spark ML, so both scale with the cluster; the
features are built with DataFrame aggregates.  Every model trains on seasons
2008-2015 and scores 2016-2017.  Scored matches contribute no result
columns and no deliveries after the first innings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.columns import (
    clean_name,
    distinct_deliveries,
    legal_delivery,
    nz,
    total_runs_with_extras,
)
from matchlytics.operators.records import chase_progress
from matchlytics.session import ensure_rdd_checkpoint_dir

TRAIN_SEASONS = (2008, 2015)
SCORE_SEASONS = (2016, 2017)


def computed_once(features: DataFrame) -> DataFrame:
    """``features`` written to the shared checkpoint folder, for fits that read them many times."""
    ensure_rdd_checkpoint_dir(features.sparkSession)
    return features.checkpoint()


def first_innings_features(ball_by_ball: DataFrame, early_overs: int = 10) -> DataFrame:
    """Per match: first-innings total and the runs, wickets and balls of its first overs.

    Copies of a delivery count once; runs include extras.  ``season`` is the
    deliveries' own season.
    """
    first = ball_by_ball.where(F.col("innings_no") == 1)
    d = distinct_deliveries(
        first, ["season", "runs_scored", "extra_runs", "player_out", "wides", "noballs"]
    )
    early = F.col("over_id") <= early_overs
    runs = total_runs_with_extras()
    return d.groupBy("match_id").agg(
        F.max("season").alias("season"),
        F.sum(runs).cast("double").alias("total"),
        F.sum(F.when(early, runs).otherwise(0)).cast("double").alias("early_runs"),
        F.count(F.when(early, F.col("player_out"))).cast("double").alias("early_wickets"),
        F.count_if(early & legal_delivery()).cast("double").alias("early_balls"),
    )


def _in_seasons(col: str, seasons: tuple[int, int]) -> Column:
    return F.col(col).between(*seasons)


# ------------------------------------------------------------ win probability


def match_win_probability(matches: DataFrame, ball_by_ball: DataFrame) -> DataFrame:
    """Probability that ``team1`` wins each decided 2016-2017 match, learned from 2008-2015.

    Features: whether team1 batted first (from the toss winner and decision),
    the first-innings total signed by who set it, and each team's training-
    season win rate.  Logistic regression with light L2 regularisation.
    """
    t1, t2 = F.col("team1"), F.col("team2")
    m = matches.dropDuplicates().where(F.col("match_winner").isin(t1, t2))
    batted_first = (
        ((F.col("toss_winner") == t1) & (F.col("toss_name") == "bat"))
        | ((F.col("toss_winner") == t2) & (F.col("toss_name") == "field"))
    )
    innings = computed_once(first_innings_features(ball_by_ball).select("match_id", "total"))
    train_mask = _in_seasons("season_year", TRAIN_SEASONS)
    mean_total = (
        m.where(train_mask).join(innings, "match_id").agg(F.avg("total")).scalar()
    )
    wins = (
        m.where(train_mask)
        .select(F.inline(F.array(
            F.struct(t1.alias("team"), (F.col("match_winner") == t1).cast("double").alias("won")),
            F.struct(t2.alias("team"), (F.col("match_winner") == t2).cast("double").alias("won")),
        )))
        .groupBy("team")
        .agg(F.avg("won").alias("rate"))
    )
    base = (
        m.select(
            "match_id",
            "season_year",
            "team1",
            "team2",
            F.coalesce(batted_first, F.lit(False)).cast("double").alias("t1_first"),
            (F.col("match_winner") == t1).cast("double").alias("label"),
        )
        .join(innings, "match_id", "left")
        .join(wins.select(F.col("team").alias("team1"), F.col("rate").alias("t1_rate")), "team1", "left")
        .join(wins.select(F.col("team").alias("team2"), F.col("rate").alias("t2_rate")), "team2", "left")
    )
    centred = F.coalesce(F.col("total"), mean_total) - mean_total
    features = computed_once(
        base.select(
            "match_id",
            "season_year",
            "label",
            "t1_first",
            (F.col("t1_first") * centred).alias("t1_set_total"),
            ((F.lit(1.0) - F.col("t1_first")) * centred).alias("t2_set_total"),
            (F.coalesce("t1_rate", F.lit(0.5)) - F.coalesce("t2_rate", F.lit(0.5))).alias("rate_gap"),
        )
    )
    inputs = ["t1_first", "t1_set_total", "t2_set_total", "rate_gap"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    ).fit(features.where(_in_seasons("season_year", TRAIN_SEASONS)))
    scored = model.transform(features.where(_in_seasons("season_year", SCORE_SEASONS)))
    return scored.groupBy("match_id").agg(
        F.avg(vector_to_array("probability")[1]).alias("p_team1_win")
    )


# ------------------------------------------------------- chases, over by over


def chase_win_probability(matches: DataFrame, ball_by_ball: DataFrame) -> DataFrame:
    """After each over of every decided 2016-2017 chase, the probability that the side batting second wins.

    Learned from the chases of 2008-2015.  The model sees the runs needed, the balls and wickets left and
    how they combine after that over, and nothing that happens later.  A chase whose first
    innings is missing gets the share of chases won in the training seasons.
    """
    decided = matches.dropDuplicates().where(F.col("win_type").isin("runs", "wickets"))
    decided = decided.select("match_id", "season_year", (F.col("win_type") == "wickets").cast("double").alias("label"))
    needed, balls = F.greatest("runs_needed", F.lit(0)).cast("double"), F.col("balls_left").cast("double")
    wickets_left = F.greatest(F.lit(10) - F.col("wickets_so_far"), F.lit(0)).cast("double")
    states = chase_progress(ball_by_ball).select(
        "match_id",
        "over_id",
        needed.alias("needed"),
        balls.alias("balls"),
        wickets_left.alias("wickets"),
        F.least(6 * needed / F.greatest(balls, F.lit(1.0)), F.lit(36.0)).alias("rate"),
        (needed / F.sqrt(balls + 1)).alias("pressure"),
        (wickets_left * F.sqrt(balls)).alias("resources"),
        (needed == 0).cast("double").alias("reached"),
        ((needed > 0) & ((balls == 0) | (wickets_left == 0))).cast("double").alias("over"),
    )
    states = computed_once(states.join(decided, "match_id"))
    inputs = ["needed", "balls", "wickets", "rate", "pressure", "resources", "reached", "over"]
    training = states.where(_in_seasons("season_year", TRAIN_SEASONS))
    share = training.agg(F.avg("label")).first()[0]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001),
        ]
    ).fit(training)
    scored = model.transform(states.where(_in_seasons("season_year", SCORE_SEASONS)))
    chances = scored.groupBy("match_id", "over_id").agg(F.avg(vector_to_array("probability")[1]).alias("p"))
    asked = decided.where(_in_seasons("season_year", SCORE_SEASONS)).select("match_id").distinct()
    overs = ball_by_ball.where(F.col("innings_no") == 2).select("match_id", "over_id").distinct()
    return (
        overs.join(asked, "match_id")
        .join(chances, ["match_id", "over_id"], "left")
        .select("match_id", "over_id", F.coalesce("p", F.lit(share)).alias("p_chase_win"))
    )


# ---------------------------------------------------------- innings forecast


def first_innings_total_forecast(ball_by_ball: DataFrame, early_overs: int = 10) -> DataFrame:
    """Forecast each 2016-2017 first-innings total from its first ``early_overs`` overs.

    A linear model on the early runs, wickets and legal balls, trained on the
    first innings of 2008-2015.
    """
    feats = computed_once(first_innings_features(ball_by_ball, early_overs))
    inputs = ["early_runs", "early_wickets", "early_balls"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="total", regParam=0.0),
        ]
    ).fit(feats.where(_in_seasons("season", TRAIN_SEASONS)))
    scored = model.transform(feats.where(_in_seasons("season", SCORE_SEASONS)))
    return scored.select("match_id", F.col("prediction").alias("predicted_total"))


# --------------------------------------------------------------- player roles

ROLE_FEATURES = ["bat_share", "strike_rate", "balls_per_dismissal", "economy", "wickets_per_ball"]


def player_career_features(ball_by_ball: DataFrame) -> DataFrame:
    """Per player id: balls faced and bowled, runs, wickets and the rates derived from them."""
    d = distinct_deliveries(
        ball_by_ball,
        ["striker", "bowler", "runs_scored", "wides", "noballs", "player_out", "bowler_wicket"],
    )
    # The three views below share these sums, so the deliveries are read once.
    met = computed_once(
        d.groupBy("striker", "bowler", "player_out").agg(
            F.count_if(F.coalesce(F.col("wides") == 0, F.lit(True))).alias("balls_faced"),
            F.sum(nz("runs_scored")).alias("runs"),
            F.count(F.lit(1)).alias("dismissals"),
            F.count_if(legal_delivery()).alias("balls_bowled"),
            F.sum(nz("runs_scored") + nz("wides") + nz("noballs")).alias("conceded"),
            F.count_if(F.coalesce(F.col("bowler_wicket"), F.lit(False))).alias("wickets"),
        )
    )

    def summed(player: str, *measures: str) -> DataFrame:
        return met.groupBy(F.col(player).alias("player_id")).agg(*(F.sum(c).alias(c) for c in measures))

    batting = summed("striker", "balls_faced", "runs")
    outs = summed("player_out", "dismissals").where(F.col("player_id").isNotNull())
    bowling = summed("bowler", "balls_bowled", "conceded", "wickets")
    stats = (
        batting.join(bowling, "player_id", "full")
        .join(outs, "player_id", "left")
        .na.fill(0, ["balls_faced", "runs", "balls_bowled", "conceded", "wickets", "dismissals"])
    )
    faced, bowled = F.col("balls_faced"), F.col("balls_bowled")
    return stats.withColumns(
        {
            "bat_share": faced / F.greatest(faced + bowled, F.lit(1)),
            "strike_rate": 100.0 * F.col("runs") / F.greatest(faced, F.lit(1)),
            "balls_per_dismissal": faced / F.greatest(F.col("dismissals"), F.lit(1)),
            "economy": 6.0 * F.col("conceded") / F.greatest(bowled, F.lit(1)),
            "wickets_per_ball": F.col("wickets") / F.greatest(bowled, F.lit(1)),
        }
    )


def player_role_clusters(ball_by_ball: DataFrame, player: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster players by career batting and bowling rates and name each cluster's role.

    K-means runs on standardised rates.  A cluster is named by its mean share
    of balls faced among all balls the players were involved in: mostly
    batting is 'batter', mostly bowling 'bowler', otherwise 'all-rounder'.
    """
    stats = computed_once(player_career_features(ball_by_ball))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=ROLE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(stats)
    assigned = model.transform(stats)
    share = assigned.groupBy("cluster").agg(F.avg("bat_share").alias("_share"))
    role = (
        F.when(F.col("_share") >= 0.65, "batter")
        .when(F.col("_share") <= 0.35, "bowler")
        .otherwise("all-rounder")
    )
    names = player.groupBy("player_id").agg(F.max(clean_name("player_name")).alias("player_name"))
    return (
        assigned.join(share, "cluster")
        .join(names, "player_id", "left")
        .select(
            "player_id",
            "player_name",
            F.col("cluster").cast("int").alias("cluster"),
            role.alias("role"),
            "balls_faced",
            "runs",
            "balls_bowled",
            "wickets",
            F.round("strike_rate", 2).alias("strike_rate"),
            F.round("economy", 2).alias("economy"),
        )
    )
