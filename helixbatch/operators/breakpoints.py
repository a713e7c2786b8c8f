"""Places where genomes are rearranged, from read pairs whose mates lie unexpectedly far apart.

A deleted, moved or turned piece of a genome makes read pairs join two distant
places of the reference.  Pairs that join the same two places support each
other; one alone is mostly chance.

Two pairs belong together if both their ends are near each other, so a pair is
a point in the plane of its two positions.  The plane is cut into cells so small
that all points of a cell belong together.  What is left is to link neighbouring
cells, which needs at most one row per position of a cell, however many pairs it
holds: crowded places cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.connected import connected
from helixbatch.session import materialise

#: Farthest that the same ends of two pairs of one breakpoint may lie apart.
NEAR = 500
SIDES = ["contig_1", "strand_1", "contig_2", "strand_2"]


def joined_places(records: DataFrame) -> DataFrame:
    """The two ends of each pair: run_id, then contig, pos and strand of the lesser and the greater end.

    records: run_id, read_id, flag, contig, pos.  Only reads with exactly two
    records count, one of each mate.
    """
    end = F.struct("contig", "pos", F.when(F.col("flag").bitwiseAND(16) != 0, "-").otherwise("+").alias("strand"))
    first, second = (F.col("flag").bitwiseAND(bit) != 0 for bit in (64, 128))
    pairs = records.groupBy("run_id", "read_id").agg(
        F.count("*").alias("n"), F.count_if(first).alias("firsts"), F.count_if(second).alias("seconds"), F.count_if(~first & ~second).alias("others"), F.min(end).alias("e1"), F.max(end).alias("e2")
    )
    whole = pairs.where("n = 2 AND firsts > 0 AND seconds > 0 AND others = 0")
    return whole.select("run_id", *(F.col(f"e{i}.{part}").alias(f"{part}_{i}") for i in (1, 2) for part in ("contig", "pos", "strand")))


def linked_cells(cells: DataFrame, near: int) -> DataFrame:
    """Neighbouring cells (a, b) that hold two pairs near each other.

    cells: the columns SIDES, x, y, cell, and points, an array of at most
    near + 1 first positions with their lowest and highest second position.
    """
    around = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((1, 0), (0, 1), (1, 1), (1, -1))))
    left = cells.select(*SIDES, "x", "y", F.col("cell").alias("a"), F.col("points").alias("mine"), F.inline(around))
    left = left.withColumns({"x": F.col("x") + F.col("dx"), "y": F.col("y") + F.col("dy")})
    both = left.join(cells.withColumnRenamed("cell", "b"), [*SIDES, "x", "y"])
    near_by = F.exists("mine", lambda p: F.exists("points", lambda q: (F.abs(p["pos"] - q["pos"]) <= near) & (q["low"] - p["high"] <= near) & (p["low"] - q["high"] <= near)))
    return both.where(near_by).select("a", "b")


def breakpoints(records: DataFrame, near: int = NEAR, min_pairs: int = 2) -> DataFrame:
    """One row per group of at least `min_pairs` pairs that join the same two places.

    records: those of pairs that were not placed as expected; see
    `joined_places`.  Groups are the largest sets connected by pairs whose two
    ends each agree in contig and strand and lie at most `near` apart.
    """
    width = near + 1
    place = [*SIDES, "x", "y"]
    pairs = materialise(joined_places(records).withColumns({"x": F.floor(F.col("pos_1") / width), "y": F.floor(F.col("pos_2") / width)}), "distant-pairs")
    points = pairs.groupBy(*place, "pos_1").agg(F.min("pos_2").alias("low"), F.max("pos_2").alias("high"))
    cells = points.groupBy(*place).agg(F.collect_list(F.struct(F.col("pos_1").alias("pos"), "low", "high")).alias("points"))
    cells = materialise(cells.withColumn("cell", F.monotonically_increasing_id()), "cells")
    groups = connected(linked_cells(cells, near))
    found = cells.select(*place, "cell").join(groups, F.col("cell") == F.col("node"), "left").select(*place, F.coalesce("group", "cell").alias("group"))
    per_run = pairs.join(found, place).groupBy("group", *SIDES, "run_id").agg(
        F.count("*").alias("pairs"), *(f(f"pos_{i}").alias(f"{name}_{i}") for i in (1, 2) for name, f in (("start", F.min), ("end", F.max)))
    )
    spans = [f(f"{name}_{i}").alias(f"{name}_{i}") for i in (1, 2) for name, f in (("start", F.min), ("end", F.max))]
    total = per_run.groupBy("group", *SIDES).agg(*spans, F.sum("pairs").alias("pairs"), F.count("*").alias("runs")).where(F.col("pairs") >= min_pairs)
    return total.select("contig_1", "strand_1", "start_1", "end_1", "contig_2", "strand_2", "start_2", "end_2", "pairs", "runs")
