"""Laws that tie the reports together, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlytics.operators import enrich as E
from matchlytics.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request, spark):
    return load_tables(spark, request.getfixturevalue(request.param))


def test_last_running_total_equals_innings_total(tables):
    enriched = E.enrich_ball_by_ball(tables.ball_by_ball)
    last = enriched.groupBy("match_id", "innings_no").agg(F.max("running_total_runs").alias("last"))
    totals = E.innings_totals(E.legal_deliveries(tables.ball_by_ball))
    mismatched = last.join(totals, ["match_id", "innings_no"], "full").where(
        ~F.col("last").eqNullSafe(F.col("total_runs"))
    )
    assert mismatched.count() == 0
