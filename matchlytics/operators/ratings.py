"""Team strengths fitted to all results at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRENGTHS = "team string, strength double, matches long, wins long"


def fit_strengths(wins: np.ndarray, tolerance: float = 1e-9, max_steps: int = 1000) -> np.ndarray:
    """Most probable strengths for ``wins[a, b]``, the matches that team a won against team b.

    A team beats another with probability proportional to its strength.  Each also
    has one win and one loss against an imaginary team of strength 1, which keeps
    unbeaten and winless teams finite.  Raises ``RuntimeError`` without convergence.

    Newton's method on the logarithms of the strengths needs few steps however many matches there are.
    Its steps are shortened so that each makes the results more probable.
    """
    logs = np.zeros(len(wins))
    if not len(wins):
        return logs
    for _ in range(max_steps):
        beats = 1 / (1 + np.exp(logs - logs[:, None]))  # and beats.T is 1 - beats, without its rounding
        beats_one, loses_to_one = 1 / (1 + np.exp(-logs)), 1 / (1 + np.exp(logs))
        slope = (wins * beats.T - wins.T * beats).sum(axis=1) + loses_to_one - beats_one
        shared = (wins + wins.T) * beats * beats.T
        curve = np.diag(shared.sum(axis=1) + 2 * beats_one * loses_to_one) - shared
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance:
            return np.exp(logs + step)
        spread = max(step.max(), 0) - min(step.min(), 0)
        logs = logs + step * (np.log1p(spread) / spread)
    raise RuntimeError(f"team strengths have not converged after {max_steps} steps")


def team_strengths(matches: DataFrame) -> DataFrame:
    """One row per team with its fitted strength, decided matches and wins; copies count once.

    Spark reduces all matches to the wins between each pair of teams, a table as
    small as the league is; only that is fitted on the driver.
    """
    won_by_first = F.col("match_winner") == F.col("team1")
    decided = matches.distinct().where(
        (F.col("team1") != F.col("team2")) & (won_by_first | (F.col("match_winner") == F.col("team2")))
    )
    loser = F.when(won_by_first, F.col("team2")).otherwise(F.col("team1"))
    pairs = decided.groupBy(F.col("match_winner").alias("winner"), loser.alias("loser")).count().collect()
    teams = sorted({r[0] for r in pairs} | {r[1] for r in pairs})
    place = {team: i for i, team in enumerate(teams)}
    wins = np.zeros((len(teams), len(teams)))
    for winner, beaten, count in pairs:
        wins[place[winner], place[beaten]] = count
    rows = zip(teams, fit_strengths(wins).tolist(), (wins + wins.T).sum(1).astype(int).tolist(), wins.sum(1).astype(int).tolist())
    return matches.sparkSession.createDataFrame(list(rows), STRENGTHS)
