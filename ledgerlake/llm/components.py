"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import discard, materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to the
    smallest one, then its smaller neighbours likewise. Every round is written to the shared
    folder, so a lost executor costs one round at most, and the number of rounds grows with
    the logarithm of the longest chain. Null ends and links of a node to itself are ignored.
    The result is stored; ``discard`` deletes it.
    """
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = materialize(edges.where("a > b").distinct(), "links")
    before, now = None, _digest(edges)
    while now[0] and now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.where("a > b").unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
        last, edges = edges, materialize(small, "links")
        discard(last)
        before, now = now, _digest(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
    found.stored_at = edges.stored_at
    return found


def _digest(edges: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when any of them does."""
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
