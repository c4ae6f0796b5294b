"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage


def _smallest_neighbours(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Every edge's upper node ``a`` with its lower neighbour ``b`` and the node's least one."""
    near = edges.select("a", "b")
    if both_ways:
        near = near.union(edges.select(F.col("b"), F.col("a")))
    least = near.groupBy("a").agg(F.min("b").alias("_least"))
    return near.join(least, "a").withColumn("_least", F.least("_least", "a"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (a, b)`` to the smallest node it is connected with.

    Two kinds of passes alternate: each node's larger neighbours, then its smaller ones, are
    linked to the smallest node around it instead. Edges thereby turn into stars, and their
    number never grows; the passes end when one changes nothing. Returns ``node, component``.
    Self-loops are nodes without a link; edges with a null are ignored.
    """
    nodes = edges.where("a is not null and b is not null")
    alone = nodes.select(F.col("a").alias("node")).union(nodes.select("b")).distinct()
    stars = cut_lineage(nodes.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while True:
        large = (_smallest_neighbours(stars, both_ways=True).where("b > a")
                 .select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct())
        near = _smallest_neighbours(large, both_ways=False)
        small = (near.select(F.col("b").alias("a"), F.col("_least").alias("b"))
                 .union(near.select("a", F.col("_least").alias("b"))).where("a <> b").distinct())
        after = cut_lineage(small)
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            break
        stars = after
    return (alone.join(stars.select(F.col("a").alias("node"), "b"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))
