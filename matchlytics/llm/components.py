"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.storage import stored


def spanning_forest(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, the smallest one that the links (left, right) lead to."""
    lowest = np.arange(nodes)
    while True:
        least = np.minimum(lowest[left], lowest[right])
        after = lowest.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if (after == lowest).all():
            return lowest
        lowest = after


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that links lead to, for every node of ``links`` (a, b).

    Repeatedly hangs each node's neighbours under the smallest of them, first the
    larger ones and then the smaller, until only stars are left.  The links
    never grow in number, and the steps grow with the logarithm of their length.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = stored(links.where("a <> b").select(high.alias("node"), low.alias("low")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("low", "node"))
        least = stored(both.groupBy("node").agg(F.min("low").alias("least")), "least_neighbours")
        least = least.select("node", F.least("node", "least").alias("least"))
        upper = stored(
            both.join(least, "node").where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), "least").distinct(),
            "upper_links",
        )
        least = stored(upper.groupBy("node").agg(F.min("least").alias("root")), "roots")
        lower = upper.join(least, "node").where(F.col("least") != F.col("root"))
        stars = stored(
            lower.select(F.col("least").alias("node"), F.col("root").alias("low"))
            .union(least.select("node", F.col("root").alias("low")))
            .distinct(),
            "links",
        )
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("low").alias("node")).distinct()
    return stars.select("node", F.col("low").alias("component")).union(roots.select("node", F.col("node").alias("component")))
