"""Column expressions shared by the league's reports and transforms."""

from matchlytics.functions.columns import (
    clean_name,
    distinct_deliveries,
    legal_delivery,
    nz,
    safe_ratio,
    total_runs_with_extras,
)

__all__ = [
    "clean_name",
    "distinct_deliveries",
    "legal_delivery",
    "nz",
    "safe_ratio",
    "total_runs_with_extras",
]
