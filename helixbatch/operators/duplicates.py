"""PCR copies among mapped pairs.

Copies of one DNA fragment start and end at the same places, whatever errors
their sequences have.  A mate's end is its contig, strand and first sequenced
base; pairs of a run with the same two ends are copies of each other, and the
one with the best base qualities counts as the original.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.code_points import code_points
from helixbatch.functions.shipping import ship_by_value
from helixbatch.operators.read_qc import PHRED_OFFSET

ship_by_value(__name__)


def summed_quality(qual: pd.Series) -> pd.Series:
    """The sum of each read's base qualities."""
    codes, starts = code_points(qual)
    sums = np.append(0, np.cumsum(codes.astype(np.int64) - PHRED_OFFSET))
    return pd.Series(sums[np.append(starts[1:], len(codes))] - sums[starts])


def mark_duplicates(placed: DataFrame, reads: DataFrame) -> DataFrame:
    """run_id, read_id, copies, original_read_id, duplicate of every pair with both mates placed.

    placed: placements as from :func:`helixbatch.operators.mapping.map_reads`;
    reads: the same reads with their qualities.  Groups are reduced before
    they are joined back, so a pile of copies is never gathered in one task.
    """
    first_base = F.when(F.col("strand") == "+", F.col("pos")).otherwise(F.col("pos") + F.col("read_len") - 1)
    end = F.struct("contig", "strand", first_base.alias("at"))
    spots = placed.where(F.col("contig").isNotNull()).groupBy("run_id", "read_id").agg(*(F.max(F.when(F.col("mate") == m, end)).alias(f"end_{m}") for m in (1, 2)))
    spots = spots.dropna(subset=["end_1", "end_2"]).select("run_id", "read_id", F.least("end_1", "end_2").alias("low"), F.greatest("end_1", "end_2").alias("high"))
    total = F.when(F.col("qual").isNotNull(), F.pandas_udf(summed_quality, "long")(F.coalesce("qual", F.lit(""))))
    quality = reads.select("run_id", "read_id", "mate", total.alias("total")).groupBy("run_id", "read_id", "mate").agg(F.max("total").alias("quality"))
    spots = spots.join(quality.groupBy("run_id", "read_id").agg(F.sum("quality").alias("quality")), ["run_id", "read_id"])
    groups = spots.groupBy("run_id", "low", "high").agg(F.count("*").alias("copies"), F.min(F.struct(-F.col("quality"), "read_id"))["read_id"].alias("original_read_id"))
    return spots.join(groups, ["run_id", "low", "high"]).select("run_id", "read_id", "copies", "original_read_id", (F.col("read_id") != F.col("original_read_id")).alias("duplicate"))


def duplicate_rates(marked: DataFrame) -> DataFrame:
    """Per run: reads of placed pairs, those that are copies, and their share."""
    counts = marked.groupBy("run_id").agg((2 * F.count("*")).alias("paired_reads"), (2 * F.count_if("duplicate")).alias("duplicate_reads"))
    return counts.withColumn("duplicate_rate", F.col("duplicate_reads") / F.col("paired_reads"))
