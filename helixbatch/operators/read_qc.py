"""Read quality control computed from the reads themselves.

Per run and mate: read lengths, per-position quality and base composition,
per-read mean quality and sequence duplication, and six PASS / WARN / FAIL
modules judged from them.  A base's quality is its character's code point
minus 33 (Phred+33); bases are compared upper-cased.

Per-position profiles are summed over Arrow batches of whole reads: a batch
gives one row per run, mate and position, never one per base, and only those
sums are shuffled, however large a run is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.code_points import code_points
from helixbatch.functions.shipping import ship_by_value

PHRED_OFFSET = 33
LETTERS = "ACGTN"

# What one pass over the reads sums up for the modules.
MODULE_SUMS = {"run_id": "string", "mate": "int", "position": "int", "seq": "string", "bases": "long", "quality": "double"} | {c.lower(): "long" for c in LETTERS}
TEXTS = {"run_id": object, "seq": object}

# Module thresholds: statistic -> (WARN test, FAIL test), each as (op, limit).
MODULES = {
    "base_quality": (("<", 25.0), ("<", 20.0)),
    "read_quality": (("<", 27.0), ("<", 20.0)),
    "n_content": ((">", 0.05), (">", 0.20)),
    "base_balance": ((">", 0.10), (">", 0.20)),
    "duplication": ((">", 0.20), (">", 0.50)),
}


def read_length_range(reads: DataFrame) -> DataFrame:
    """Per run and mate: reads, bases, shortest, longest and mean length."""
    n = F.length("seq")
    return reads.groupBy("run_id", "mate").agg(
        F.count(F.lit(1)).alias("reads"),
        F.sum(n).cast("bigint").alias("bases"),
        F.min(n).cast("int").alias("shortest"),
        F.max(n).cast("int").alias("longest"),
    ).withColumn("mean_length", F.col("bases") / F.col("reads"))


def position_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per frame of non-empty reads: bases, summed quality and base counts of each run, mate and position."""
    for reads in frames:
        if reads.empty:
            continue
        by_file = reads.groupby(["run_id", "mate"], sort=False, dropna=False)
        group, lengths = by_file.ngroup().to_numpy(), reads["seq"].str.len().to_numpy(dtype=np.int64)
        files = reads[["run_id", "mate"]].drop_duplicates()
        widths = np.zeros(len(files), np.int64)
        np.maximum.at(widths, group, lengths)
        first = np.cumsum(widths) - widths
        bases, starts = code_points(reads["seq"])
        qualities, _ = code_points(reads["qual"])
        slot = np.arange(len(bases)) + np.repeat(first[group] - starts, lengths)
        size = int(widths.sum())
        sums = {"bases": np.bincount(slot, minlength=size), "quality": np.bincount(slot, qualities.astype(np.int64) - PHRED_OFFSET, size).astype(np.int64)}
        sums |= {letter.lower(): np.bincount(slot[bases == ord(letter)], minlength=size) for letter in LETTERS}
        out = files.loc[files.index.repeat(widths)].reset_index(drop=True)
        yield out.assign(position=np.arange(size) - np.repeat(first, widths) + 1, **sums)


def position_profile(reads: DataFrame) -> DataFrame:
    """Per run, mate and position: reads reaching it, mean quality and base shares."""
    counts = [letter.lower() for letter in LETTERS]
    shape = "run_id string, mate int, position int, bases long, quality long, " + ", ".join(f"{c} long" for c in counts)
    sums = reads.where(F.length("seq") > 0).select("run_id", "mate", "seq", "qual").mapInPandas(position_sums, shape)
    total = sums.groupBy("run_id", "mate", "position").agg(*(F.sum(c).alias(c) for c in ("bases", "quality", *counts)))
    return total.select(
        "run_id", "mate", "position", "bases", (F.col("quality") / F.col("bases")).alias("mean_quality"), *((F.col(c) / F.col("bases")).alias(f"{c}_share") for c in counts)
    )


def per_base_quality(profile: DataFrame) -> DataFrame:
    return profile.select("run_id", "mate", "position", F.col("bases").alias("reads"), "mean_quality")


def n_content_by_position(profile: DataFrame) -> DataFrame:
    return profile.select("run_id", "mate", "position", "bases", "n_share")


def base_composition_by_position(profile: DataFrame) -> DataFrame:
    return profile.select("run_id", "mate", "position", "bases", "a_share", "c_share", "g_share", "t_share", "n_share")


def read_mean_quality(reads: DataFrame) -> DataFrame:
    """Per run and mate: non-empty reads, mean of their mean quality, reads below 20.

    Each read's mean is computed in place from its quality string, so no
    per-read shuffle is needed.
    """
    codes = F.transform(F.split("qual", ""), lambda c: F.ascii(c))
    total = F.aggregate(codes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    n = F.length("qual")
    per_read = reads.where(F.length("seq") > 0).select(
        "run_id", "mate", (total / n - PHRED_OFFSET).alias("q")
    )
    return per_read.groupBy("run_id", "mate").agg(
        F.count(F.lit(1)).alias("scored_reads"),
        F.avg("q").alias("mean_read_quality"),
        F.count_if(F.col("q") < 20).cast("bigint").alias("low_quality_reads"),
    )


def sequence_duplication_level(reads: DataFrame) -> DataFrame:
    """Per run and mate: reads, exact distinct sequences, and 1 - distinct / reads.

    Sequences are counted by a group-by on the sequence itself, combined
    map-side, so repeated sequences shrink before the shuffle.
    """
    per_seq = reads.groupBy("run_id", "mate", "seq").agg(F.count(F.lit(1)).alias("n"))
    return per_seq.groupBy("run_id", "mate").agg(
        F.sum("n").cast("bigint").alias("reads"), F.count(F.lit(1)).alias("distinct_sequences")
    ).withColumn("duplication", 1 - F.col("distinct_sequences") / F.col("reads"))


def approx_duplication_level(reads: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per run and mate: exact reads and a HyperLogLog estimate of distinct sequences.

    One pass and no shuffle of sequences: each task keeps a DataSketches HLL
    sketch per group (sparse while small, at most 2**lg_k 4-bit slots) and the
    sketches are merged.  With ``lg_k=16`` the relative standard error is
    about 0.4%, well inside 2%.  Each sequence is prefixed with a marker
    because the sketch ignores empty strings, and the empty read is a value.
    """
    marked = F.concat(F.lit(">"), F.col("seq"))
    out = reads.groupBy("run_id", "mate").agg(
        F.count(F.lit(1)).alias("reads"),
        F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)).cast("double").alias("distinct_estimate"),
    )
    dup = F.least(F.greatest(1 - F.col("distinct_estimate") / F.col("reads"), F.lit(0.0)), F.lit(1.0))
    return out.withColumn("duplication", dup)


def _status(stat: Column, warn: tuple[str, float], fail: tuple[str, float]) -> Column:
    def test(op_limit: tuple[str, float]) -> Column:
        op, limit = op_limit
        cond = stat < limit if op == "<" else stat > limit
        return F.coalesce(cond, F.lit(False))

    return F.when(test(fail), F.lit("FAIL")).when(test(warn), F.lit("WARN")).otherwise(F.lit("PASS"))


def module_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All that the modules need of each frame: the sums of `position_sums`, and each distinct sequence.

    A sequence has its number of reads as `bases` and their summed mean quality
    as `quality`; rows of a position have no sequence, and the other way round.
    """
    for reads in frames:
        if reads.empty:
            continue
        lengths = reads["seq"].str.len().to_numpy(dtype=np.int64)
        codes, starts = code_points(reads["qual"])
        before = np.concatenate([[0], np.cumsum(codes, dtype=np.int64)])
        means = (before[starts + lengths] - before[starts]) / np.maximum(lengths, 1) - PHRED_OFFSET
        scored = reads[["run_id", "mate", "seq"]].assign(quality=np.where(lengths > 0, means, 0.0), bases=1)
        yield scored.groupby(["run_id", "mate", "seq"], sort=False, as_index=False).sum().reindex(columns=MODULE_SUMS).astype(TEXTS)
        for sums in position_sums(iter([reads[lengths > 0].reset_index(drop=True)])):
            yield sums.reindex(columns=MODULE_SUMS).astype(TEXTS)


def read_qc_modules(reads: DataFrame) -> DataFrame:
    """Six verdicts per run and mate: ``(run_id, mate, module, statistic, status)``, from one pass over the reads.

    Positions and distinct sequences are summed by one group-by, so equal
    sequences shrink before they are shuffled.
    """
    shape = ", ".join(f"{c} {kind}" for c, kind in MODULE_SUMS.items())
    keys = ["run_id", "mate", "position", "seq"]
    total = reads.select("run_id", "mate", "seq", "qual").mapInPandas(module_sums, shape).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in MODULE_SUMS if c not in keys))
    share = {c: F.col(c) / F.col("bases") for c in ("quality", "a", "c", "g", "t", "n")}
    at, length = F.col("position").isNotNull(), F.length("seq")
    stats = total.groupBy("run_id", "mate").agg(
        F.min(F.when(at, share["quality"])).alias("base_quality"),
        F.max(F.when(at, share["n"])).alias("n_content"),
        F.max(F.when(at, F.greatest(F.abs(share["a"] - share["t"]), F.abs(share["g"] - share["c"])))).alias("base_balance"),
        F.try_divide(F.sum(F.when(length > 0, F.col("quality"))), F.sum(F.when(length > 0, F.col("bases")))).alias("read_quality"),
        (1 - F.count("seq") / F.sum(F.when(~at, F.col("bases")))).alias("duplication"),
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
    )
    rows = [
        F.struct(F.lit(name).alias("module"), F.col(name).cast("double").alias("statistic"), _status(F.col(name), w, f).alias("status"))
        for name, (w, f) in MODULES.items()
    ]
    length_status = (
        F.when(F.col("shortest") == 0, F.lit("FAIL")).when(F.col("shortest") != F.col("longest"), F.lit("WARN")).otherwise(F.lit("PASS"))
    )
    rows.append(
        F.struct(F.lit("read_length").alias("module"), F.col("shortest").cast("double").alias("statistic"), length_status.alias("status"))
    )
    return stats.select("run_id", "mate", F.inline(F.array(*rows)))


def qc_tally_from_modules(modules: DataFrame, mate: int = 1) -> DataFrame:
    """Per run, how many of its modules PASS, WARN and FAIL for one mate."""
    s = F.col("status")
    return modules.where(F.col("mate") == mate).groupBy("run_id").agg(
        F.count_if(s == "PASS").cast("bigint").alias("pass"),
        F.count_if(s == "WARN").cast("bigint").alias("warn"),
        F.count_if(s == "FAIL").cast("bigint").alias("fail"),
    )


ship_by_value(__name__)
