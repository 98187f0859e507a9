"""Connected groups of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage


def _hooked(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    The minimum is written first, so that the join meets two plain tables and a
    node with very many neighbours can be split over tasks.
    """
    lowest = stage(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "component-lows")
    joined = edges.join(lowest, "a")
    if keep_larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges (a, b) with the smallest node of its group.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, and then all its smaller ones. The number of
    rounds grows with the logarithm of the longest path. Returns node and
    component; nodes without an edge to another node are left out.
    """
    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stage(ordered.distinct(), "component-edges"), None
    while True:
        mirrored = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = stage(_hooked(mirrored, True).distinct(), "component-edges")
        edges = stage(_hooked(larger, False).filter("a <> b").distinct(), "component-edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
