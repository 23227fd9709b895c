"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("low"))
    moved = down.join(least, "node").where("other > low").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("node", "low"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the edges
    are stars. Minima are aggregated before the shuffle and joined back, so a node with very
    many neighbours is never gathered in one task.
    """
    edges = stored(edges.where("a <> b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
    inner = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return inner.union(inner.select("component", "component").distinct())
