"""Connected components of a large set of links, computed by Spark.

Each round points nodes at ever smaller neighbours, first from every node to its
larger neighbours and then to its smaller ones, until every node of a component
points at the component's smallest.  Rounds grow with the logarithm of the
longest chain.  Links stay distributed; a node with very many links is one key of
an aggregation and of joins whose skewed partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed


def _pointed(links: DataFrame, upward: bool) -> DataFrame:
    """Point each node's larger (or not larger) neighbours at the smallest among the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if upward:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    moved = joined.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.where("a != m").select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node of ``links`` (``a, b``); the component is its smallest node."""
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = checkpointed(ordered), None
    while True:
        mark = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before = mark
        now = checkpointed(_pointed(_pointed(now, upward=True), upward=False))
