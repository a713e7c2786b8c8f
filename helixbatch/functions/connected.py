"""Groups of nodes that a table of links connects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.session import materialise


def connected(links: DataFrame) -> DataFrame:
    """``(node, group)`` of every node in `links` (columns a and b): equal groups for nodes joined by any chain.

    In each round every group moves to the neighbour that comes first in an
    order drawn anew, if that comes before itself, and links are redrawn
    between the groups that are left.  Their number falls by a constant factor
    a round, also along chains of any length.
    """
    edges = materialise(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = edges.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct()
    edges, turn = edges.where("a != b"), 0
    while not edges.isEmpty():
        first = edges.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("b"))
        earlier = F.xxhash64("b", F.lit(turn)) < F.xxhash64("a", F.lit(turn))
        moves = materialise(first.select(F.col("a").alias("old"), F.when(earlier, F.col("b")).otherwise(F.col("a")).alias("new")), "moves")
        groups = materialise(groups.join(moves, F.col("group") == F.col("old"), "left").select("node", F.coalesce("new", "group").alias("group")), "groups")
        from_a = edges.join(moves, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        edges = materialise(from_a.join(moves, F.col("b") == F.col("old")).select("a", F.col("new").alias("b")).where("a != b").distinct(), "links")
        turn += 1
    return groups
