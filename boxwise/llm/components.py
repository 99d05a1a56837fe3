"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwise.llm.blocks import stored


def _links(df: DataFrame) -> DataFrame:
    return df.where("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours move to its smallest neighbour (or to itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _links(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _links(moved.union(least.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: alternating large-star and small-star steps.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns ``node`` and ``component`` (the smallest
    node reachable) for every node with a link to another one; an empty table
    gives an empty result. Each step is a join with per-node minima, so a hub
    with very many neighbours is never gathered. Links are written to the shared
    folder after each round.
    """
    now, before = stored(_links(links), "links"), None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or size[0] == 0:
            break
        before, now = size, stored(_small_star(_large_star(now)), "links")
    tops = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
