"""Cleaning and enrichment of the five league tables.

Each transform is a pure ``DataFrame -> DataFrame`` function, so they chain with
``DataFrame.transform``.  Constants that shape the results (thresholds, the
``as_of`` date) are keyword arguments whose defaults give the standard output.
NULL handling follows SQL: a NULL condition takes the ``otherwise`` branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.columns import clean_name, legal_delivery
from matchlytics.sources.tables import Tables

# Added columns that need a join, with the columns that determine them.
DERIVED_COLUMNS = {"running_total_runs": ["match_id", "innings_no", "over_id"]}

# --------------------------------------------------------------------- deliveries


def legal_deliveries(ball_by_ball: DataFrame) -> DataFrame:
    """Keep legal balls: ``wides = 0 AND noballs = 0``; a NULL flag drops the row.

    Every downstream report sees only these rows, so runs hit off no-balls and
    dismissals on wides are out of scope once this runs.
    """
    return ball_by_ball.where(legal_delivery())


def innings_totals(legal: DataFrame) -> DataFrame:
    """Total and mean runs off the bat per match innings (NULL runs skipped)."""
    return legal.groupBy("match_id", "innings_no").agg(
        F.sum("runs_scored").alias("total_runs"),
        F.avg("runs_scored").alias("average_runs"),
    )


def running_total_runs(legal: DataFrame) -> DataFrame:
    """Add ``running_total_runs``: the innings total through the end of each row's over.

    Every ball of an over carries the end-of-over total (an ordering by over
    only, with peers sharing the value); rows with NULL ``over_id`` sort
    before over 1.  Instead of a window over the whole fact table, which would
    sort each innings' deliveries in one task and let a hot innings stall it,
    runs are first summed per over (a map-side partial aggregate), the
    cumulative sum runs over that small per-over table, and the result joins
    back on the over.  Adaptive execution broadcasts the per-over side when it
    is small and splits skewed partitions otherwise.  The join is a left join
    on keys that are unique on the per-over side, so when a later step does
    not read ``running_total_runs`` the optimizer drops the join entirely.
    """
    per_over = legal.groupBy(
        F.col("match_id").alias("_m"),
        F.col("innings_no").alias("_i"),
        F.col("over_id").isNull().alias("_n"),
        F.coalesce(F.col("over_id"), F.lit(0)).alias("_o"),
    ).agg(F.sum("runs_scored").alias("_over_runs"))
    w = (
        Window.partitionBy("_m", "_i")
        .orderBy(F.desc("_n"), F.asc("_o"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = per_over.select(
        "_m", "_i", "_n", "_o", F.sum("_over_runs").over(w).alias("running_total_runs")
    )
    on = (
        (legal["match_id"] == cumulative["_m"])
        & (legal["innings_no"] == cumulative["_i"])
        & (legal["over_id"].isNull() == cumulative["_n"])
        & (F.coalesce(legal["over_id"], F.lit(0)) == cumulative["_o"])
    )
    return legal.join(cumulative, on, "left").select(*legal.columns, "running_total_runs")


def high_impact_deliveries(df: DataFrame, run_threshold: int = 6) -> DataFrame:
    """Add ``high_impact``: more than ``run_threshold`` runs including extras, or a bowler's wicket.

    Never NULL; a plain six (6 + 0) is not high impact.
    """
    cond = (F.col("runs_scored") + F.col("extra_runs") > run_threshold) | (
        F.col("bowler_wicket") == F.lit(True)
    )
    return df.withColumn("high_impact", F.coalesce(cond, F.lit(False)))


def enrich_ball_by_ball(ball_by_ball: DataFrame, legal_only: bool = True) -> DataFrame:
    """Legal deliveries with ``running_total_runs`` and ``high_impact`` appended."""
    rows = legal_deliveries(ball_by_ball) if legal_only else ball_by_ball
    return rows.transform(running_total_runs).transform(high_impact_deliveries)


# ------------------------------------------------------------------------ matches


def match_date_parts(matches: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``dayofmonth`` of ``match_date`` (NULL in, NULL out)."""
    d = F.col("match_date")
    return matches.withColumns(
        {"year": F.year(d), "month": F.month(d), "dayofmonth": F.dayofmonth(d)}
    )


def margin_band(margin: Column, high: int = 100, medium: int = 50) -> Column:
    """'high' at or above ``high``, 'medium' from ``medium`` up, else 'low' (NULL is 'low')."""
    return F.when(margin >= high, "high").when(margin >= medium, "medium").otherwise("low")


def win_margin_category(matches: DataFrame, high: int = 100, medium: int = 50) -> DataFrame:
    """Add ``win_margin_category``; runs and wickets margins share one scale."""
    return matches.withColumn(
        "win_margin_category", margin_band(F.col("win_margin"), high, medium)
    )


def toss_match_winner(matches: DataFrame) -> DataFrame:
    """Add ``toss_match_winner``: 'Yes' when the toss winner won, else 'No' (NULL is 'No')."""
    return matches.withColumn(
        "toss_match_winner",
        F.when(F.col("toss_winner") == F.col("match_winner"), "Yes").otherwise("No"),
    )


def enrich_match(matches: DataFrame) -> DataFrame:
    """Matches with date parts, margin band and toss-winner-won flag."""
    return matches.transform(match_date_parts).transform(win_margin_category).transform(
        toss_match_winner
    )


# ------------------------------------------------------------------------ players


def normalize_player_names(player: DataFrame) -> DataFrame:
    """Replace ``player_name`` by its cleaned form (ASCII letters, digits, space; lower case)."""
    return player.withColumn("player_name", clean_name("player_name"))


def fill_player_defaults(player: DataFrame, default: str = "unknown") -> DataFrame:
    """NULL ``batting_hand`` and ``bowling_skill`` become ``default``."""
    return player.fillna({"batting_hand": default, "bowling_skill": default})


def batting_style_of(hand: Column) -> Column:
    """'Left-Handed' when the hand text contains 'Left' (case-sensitive), else 'Right-Handed'."""
    return F.when(hand.contains("Left"), "Left-Handed").otherwise("Right-Handed")


def batting_style(player: DataFrame) -> DataFrame:
    """Add ``batting_style`` from ``batting_hand``."""
    return player.withColumn("batting_style", batting_style_of(F.col("batting_hand")))


def enrich_player(player: DataFrame) -> DataFrame:
    """Players with cleaned names, filled defaults and a batting style."""
    return (
        player.transform(normalize_player_names)
        .transform(fill_player_defaults)
        .transform(batting_style)
    )


# ------------------------------------------------------------------- appearances


def veteran_status(player_match: DataFrame, age: int = 35) -> DataFrame:
    """Add ``veteran_status``: 'Veteran' from ``age`` on, else 'Non-Veteran' (NULL age too)."""
    return player_match.withColumn(
        "veteran_status",
        F.when(F.col("age_as_on_match") >= age, "Veteran").otherwise("Non-Veteran"),
    )


def _as_of_year(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.year(F.current_date())
    return F.year(F.lit(as_of).cast("date"))


def years_since_debut(player_match: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add ``years_since_debut``: the year of ``as_of`` minus the row's ``season_year``.

    Despite the name this counts years since that appearance's season.  With
    ``as_of=None`` it follows today's date in the session time zone, so pin it
    for reproducible output.
    """
    return player_match.withColumn(
        "years_since_debut", (_as_of_year(as_of) - F.col("season_year")).cast("int")
    )


def enrich_player_match(player_match: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Appearances with a veteran flag and years since the season."""
    return player_match.transform(veteran_status).transform(years_since_debut, as_of)


# -------------------------------------------------------------------------- all


def enrich(tables: Tables, as_of: dt.date | str | None = None, legal_only: bool = True) -> Tables:
    """Enrich all five tables; ``team`` passes through unchanged."""
    return Tables(
        ball_by_ball=enrich_ball_by_ball(tables.ball_by_ball, legal_only=legal_only),
        matches=enrich_match(tables.matches),
        player=enrich_player(tables.player),
        player_match=enrich_player_match(tables.player_match, as_of),
        team=tables.team,
    )
