"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node moves to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.filter("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its neighbours below it move to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).union(moved).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with.

    ``edges`` has two columns of longs. Only nodes that are joined to a smaller one
    are returned; every other node is its own root. The stars of edges around
    each node are rehung on their smallest node until nothing changes, which
    takes a number of steps that grows with the logarithm of the graph; every
    step aggregates and joins, and no task or driver holds a whole component.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = stored(
        edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "graph-edges"
    )
    seen = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = now
