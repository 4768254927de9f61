"""Connected components by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node in ``edges`` (``a``, ``b``: longs in random order).

    Every round maps each node to the smallest of itself and its neighbours and
    joins the edges to their new ends, until none is left. Numbers that are
    hashes shrink the graph by a good part each time. Only sums and minima are
    grouped, so a node with very many edges is no problem.
    """
    edges = saved(edges.where("a != b").distinct(), "component-edges")
    steps = []
    while edges.take(1):
        both = edges.union(edges.select("b", "a"))
        parents = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent")), "component-parents")
        steps.append(parents)
        moved = edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
        moved = moved.join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
        edges = saved(moved.where("pa != pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "component-edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = steps.pop().withColumnRenamed("parent", "component")
    while steps:
        later = result.select(F.col("node").alias("parent"), "component")
        result = steps.pop().join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return saved(result, "components")
