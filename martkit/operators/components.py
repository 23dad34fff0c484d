"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.scratch import Scratch


def _moved_to_minimum(edges: DataFrame) -> DataFrame:
    """``edges`` (``a``, ``b``) with the smallest ``b`` of each ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  Each
    step shortens all paths, so the number of rounds grows with the logarithm of the
    longest.  No node's neighbours are ever gathered: the minimum is an aggregate and
    comes back by a join.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step, seen = 0, None
    edges = scratch.store("edges0", edges)
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b")).distinct()
        seen, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        larger = _moved_to_minimum(both).filter("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smaller = _moved_to_minimum(larger)
        linked = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(smaller.select("a", "low")).filter("a <> b").distinct()
        edges = scratch.store(f"edges{step}", linked)
        scratch.drop(f"edges{step - 1}")
