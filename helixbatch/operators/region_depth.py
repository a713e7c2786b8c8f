"""Genome windows where a run has far more or fewer reads than the other runs suggest.

A deleted gene leaves a run without reads where all others have them; a
duplicated one doubles them.  What to expect in a window is the other runs'
share of reads there, times the run's own total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch.sources.genome import CHUNK

MIN_SCORE = 3.0


def depth_score(reads: Column, expected: Column) -> Column:
    """How far a count lies from its expectation, in standard deviations of a Poisson count."""
    return F.sqrt(reads) + F.sqrt(reads + 1) - F.sqrt(4 * expected + 1)


def depth_anomalies(alignments: DataFrame, contigs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """run_id, contig, start, reads, expected and score of every window that stands out.

    alignments: run_id, read_id, contig and pos; contigs: contig and length.  A
    read counts once per window.  Windows in which a run has no reads are judged
    too: only those where enough were expected to reach the score are looked up,
    by powers of two of the reads that all runs have there.
    """
    placed = alignments.join(contigs.select("contig", "length"), "contig").where((F.col("pos") >= 1) & (F.col("pos") <= F.col("length")))
    start = (F.floor((F.col("pos") - 1) / CHUNK) * CHUNK + 1).cast("long")
    cells = placed.select("run_id", "contig", start.alias("start"), "read_id").distinct().groupBy("run_id", "contig", "start").agg(F.count("*").alias("reads"))
    totals = cells.groupBy("run_id").agg(F.sum("reads").alias("run_total"))
    whole = cells.agg(F.sum("reads")).scalar()
    runs = totals.withColumn("others", whole - F.col("run_total")).where("others > 0")
    windows = cells.groupBy("contig", "start").agg(F.sum("reads").alias("window_total"))

    # a window without reads scores 1 - sqrt(4 * expected + 1)
    least = ((min_score + 1) ** 2 - 1) / 4 * F.col("others") / F.col("run_total")
    level = F.floor(F.log2(F.greatest(least, F.lit(1.0)))).cast("int")
    top = F.floor(F.log2(whole)).cast("int")
    wanted = runs.where(level <= top).select("*", F.explode(F.sequence(level, top)).alias("level"))
    levelled = windows.withColumn("level", F.floor(F.log2("window_total")).cast("int"))
    empty = wanted.join(levelled, "level").join(cells, ["run_id", "contig", "start"], "left_anti").withColumn("reads", F.lit(0).cast("long"))
    filled = cells.join(runs, "run_id").join(windows, ["contig", "start"])
    columns = ["run_id", "contig", "start", "reads", "run_total", "others", "window_total"]
    judged = filled.select(*columns).unionByName(empty.select(*columns))
    expected = F.col("run_total") * (F.col("window_total") - F.col("reads")) / F.col("others")
    scored = judged.withColumn("expected", expected).withColumn("score", depth_score(F.col("reads"), F.col("expected")))
    return scored.where((F.col("score") > min_score) | (F.col("score") < -min_score)).select("run_id", "contig", "start", "reads", "expected", "score")
