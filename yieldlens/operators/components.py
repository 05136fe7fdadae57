"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (around.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())


def _settled(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.col("b").alias("root"))


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every linked node.

    ``links`` has columns ``a`` and ``b``; self-links and repeated links do no harm.
    Nodes without a link and roots themselves are left out.  Stars are rewired towards
    smaller nodes until nothing changes, in a number of steps that grows with the logarithm
    of the longest chain.  Each step is checkpointed, so that a lost executor costs one
    step.  A node with very many neighbours is pre-aggregated, and its join is one that
    adaptive execution can split.
    """
    edges, before = links.select("a", "b"), None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return _settled(edges)
        before = state
