"""Connected components of a graph given as links, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``links`` (``a``, ``b``).

    Rounds of linking every node's larger neighbours, then its smaller ones,
    to the smallest node it knows turn each component into a star, in a
    number of rounds that grows with the logarithm of its size.
    """

    def towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if larger:
            both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.join(least, "a").filter(F.col("b") > F.col("a") if larger else F.col("b") != F.col("least"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
        return moved.filter("a != b").distinct()

    edges, before = stored(links.filter("a != b").select("a", "b").distinct(), "links"), None
    while True:
        edges = stored(towards_smallest(towards_smallest(edges, larger=True), larger=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
