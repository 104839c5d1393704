"""Per-key sequences cut into ordered blocks give the same answers as one unbroken sequence."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlytics.operators.careers import batter_rolling_form
from matchlytics.operators.teams import _combine_streaks, team_win_streaks
from matchlytics.sources.tables import read_table


def longest_run(results: list[bool]) -> int:
    best = run = 0
    for won in results:
        run = run + 1 if won else 0
        best = max(best, run)
    return best


def block_summary(block: list[bool]) -> dict:
    losses = block.count(False)
    prefix = next((i for i, won in enumerate(block) if not won), len(block))
    suffix = next((i for i, won in enumerate(reversed(block)) if not won), len(block))
    return {"n": len(block), "losses": losses, "prefix": prefix, "suffix": suffix, "best": longest_run(block)}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.booleans(), min_size=1, max_size=60),
    st.lists(st.integers(min_value=1, max_value=60), max_size=10),
)
def test_streak_fold_equals_unbroken_run(results, cuts):
    edges = sorted({c for c in cuts if c < len(results)})
    pieces, start = [], 0
    for edge in edges + [len(results)]:
        pieces.append(results[start:edge])
        start = edge
    rows = [{"team": "T", "_block": i, **block_summary(p)} for i, p in enumerate(pieces) if p]
    out = _combine_streaks(pd.DataFrame(rows).sample(frac=1.0, random_state=0))
    assert out["longest_streak"].iloc[0] == longest_run(results)


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_streaks_do_not_depend_on_block_count(spark, sf001):
    matches = read_table(spark, sf001, "matches")
    _same(team_win_streaks(matches, blocks=1), team_win_streaks(matches, blocks=41))


def test_rolling_form_does_not_depend_on_block_count(spark, sf001):
    b = read_table(spark, sf001, "ball_by_ball")
    _same(batter_rolling_form(b, blocks=1), batter_rolling_form(b, blocks=97))
