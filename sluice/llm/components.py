"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (a, b)`` to one node of its component: ``(node, root)``.

    Each pass folds every node into the neighbour (or itself) that a hash of the pass
    ranks lowest, then relabels the edges; a fixed share of the nodes disappears each
    time whatever the graph's shape, so long chains take few passes. Nulls and self-loops
    are ignored. Only counts reach the driver.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    mapping = None
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("node"))
        best = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("other"))
        fold = stored(best.select(F.col("a").alias("node"),
                                  F.least("other", rank(F.col("a")))["node"].alias("root")), "fold")
        if mapping is None:
            mapping = fold
        else:
            mapping = stored(
                mapping.join(fold.toDF("root", "next"), "root", "left")
                .select("node", F.coalesce("next", "root").alias("root")), "mapping")
        edges = stored(
            edges.join(fold.toDF("a", "x"), "a").join(fold.toDF("b", "y"), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "edges")
        turn += 1
    return mapping if mapping is not None else edges.toDF("node", "root")
