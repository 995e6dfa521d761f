"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm.corpus import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that a path leads to.

    Every node in turn hands its larger, then its smaller neighbours to the smallest one it
    knows, until all point straight at the smallest node of their component. The number of
    rounds grows with the logarithm of the longest path. Each round is written to shared
    storage, so a lost executor costs one round at most. Links of a node with itself or with
    null are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("a is not null and b is not null and a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        larger = staged(larger, "components")
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        edges = staged(smaller.where("node <> to").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())
