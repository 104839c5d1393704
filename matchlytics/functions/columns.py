"""Built-in column expressions used across the reports.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation; nothing runs as Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.schemas import DELIVERY_GRAIN

# Characters kept by the player-name cleaning: ASCII letters, digits and space.
NAME_JUNK_PATTERN = "[^a-zA-Z0-9 ]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def legal_delivery() -> Column:
    """True for a legal ball: no wide and no no-ball.

    A NULL in either flag makes the predicate NULL, so ``where`` drops the row.
    """
    return (F.col("wides") == 0) & (F.col("noballs") == 0)


def clean_name(c: str | Column = "player_name") -> Column:
    """Delete everything but ASCII letters, digits and spaces, then lower-case.

    Blanks are not trimmed and NULL stays NULL, so namesakes and NULL names
    each form one group in name-keyed reports.
    """
    return F.lower(F.regexp_replace(col(c), NAME_JUNK_PATTERN, ""))


def nz(c: str | Column) -> Column:
    """The value, with NULL read as 0."""
    return F.coalesce(col(c), F.lit(0))


def total_runs_with_extras() -> Column:
    """Runs off the bat plus extras, each NULL read as 0."""
    return nz("runs_scored") + nz("extra_runs")


def runs_conceded() -> Column:
    """Runs charged to the bowler: off the bat, wides and no-balls (NULL as 0)."""
    return nz("runs_scored") + nz("wides") + nz("noballs")


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    den_c = col(den)
    return F.when(den_c != 0, F.lit(scale) * col(num) / den_c)


def count_true(c: str | Column) -> Column:
    """Number of rows where the condition is true (NULL counts as false)."""
    return F.count_if(F.coalesce(col(c), F.lit(False)))


def distinct_deliveries(ball_by_ball: DataFrame, columns: list[str]) -> DataFrame:
    """One row per delivery grain key, keeping ``columns``.

    Copies of a delivery are exact, so they are equal in every kept column and
    ``distinct`` finds them.  It plans as a hash aggregate with a map-side partial
    step: even a huge group of copies collapses before the shuffle.
    Only the requested columns are read from storage.
    """
    keep = list(dict.fromkeys(DELIVERY_GRAIN + list(columns)))
    return ball_by_ball.select(*keep).distinct()
