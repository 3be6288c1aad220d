"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); the component is its smallest node.

    Each pass points every neighbour of a node at the smallest node around it, first towards
    larger and then towards smaller neighbours. The edges turn into stars within a number of passes
    that grows with the logarithm of the longest path. The neighbourhood minimum is an aggregation,
    so a node with very many neighbours is never gathered into one task.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        edges = saved(smaller.union(own).where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b")).distinct()
