"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.common import durable


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Point the neighbours of every node ``u`` that satisfy ``keep`` at the smallest node around it."""
    # Written out, so that the join deals both sides anew and can split a hub's edges.
    smallest = durable(edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root")))
    return edges.join(smallest, "u").filter(keep).select(F.col("v").alias("u"), F.col("root").alias("v"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, from ``edges`` (a, b) of whole numbers.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until no
    edge changes.  Nodes without an edge to another node are not returned.
    """
    def settle(found: DataFrame) -> tuple[DataFrame, tuple]:
        found = durable(found.filter("u <> v").distinct())
        return found, tuple(found.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())

    stars, state = settle(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, "v > u").filter("u <> v").distinct()
        large = durable(large)
        roots = large.groupBy("u").agg(F.min("v").alias("v"))
        before, (stars, state) = state, settle(_to_smallest(large, "true").union(roots))
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
