"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.corpus import stage


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest one."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return (
        both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    ).distinct()


def _to_smallest_parent(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("root").alias("b"))).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every
    node of ``links`` (columns ``a`` and ``b``, same ordered type, no nulls)
    that isn't the smallest of its component itself.

    Links are moved towards the smallest neighbour until only stars are left.
    Every step is written to the shared folder; only its row count and a
    checksum reach the driver.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = stage(_to_smallest_parent(_to_smallest_neighbour(links)), "links")
