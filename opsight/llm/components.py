"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    """(u, low): the lowest neighbour of each u."""
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of ``links``; the root is the smallest reachable node.

    Alternates large-star and small-star steps: each node hands its neighbours to
    the lowest one it knows, so a component shrinks to a star in a number of
    rounds that grows with the logarithm of its size. Every step is an
    aggregation and a join; a node with very many neighbours is combined before
    the shuffle and never gathered. Each round is checkpointed.

    Links with a null end or from a node to itself add nothing. Without links
    the result is empty.
    """
    edges = cut_lineage(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(edges.select("v", "v")).distinct())
        seen = state
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        large = (both.join(_lowest(both), "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        lowest = _lowest(large)
        small = (large.join(lowest, "u").where(F.col("v") != F.col("low"))
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest.select("u", "low")).distinct())
        edges = cut_lineage(small)
