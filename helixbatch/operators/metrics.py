"""Assembly of the 21-column per-run metrics record.

Each source of a run's numbers (alignment records, kept reports, new
mappings, QC verdicts) is first reduced to one row per run; the record is
then a chain of left equi-joins on run_id with the documented defaults
(counts 0, rates 0.0, lengths NULL).  All inputs of the joins have one row
per run, so none of them skews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch import schemas
from helixbatch.functions.text import safe_rate

def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _count(name: str) -> Column:
    return F.coalesce(F.col(name).cast("bigint"), _zero())


def assemble(
    runs: DataFrame,
    flags: DataFrame,
    lengths: DataFrame | None,
    rollup: DataFrame | None,
    qc: DataFrame | None,
    now: float,
    cram_root: str,
) -> DataFrame:
    """Join per-run parts into records.

    ``runs``: run_id, sample_name.  ``flags``: run_id, total, mapped,
    properly_paired, singletons, duplicates.  ``lengths``: run_id,
    average_read_length, insert_size_mean, insert_size_sd.  ``rollup``:
    run_id, total_mapped, contigs_with_mapped.  ``qc``: run_id, pass, warn,
    fail.  Missing parts give the defaults.
    """
    df = runs.select("run_id", "sample_name").join(flags, "run_id", "left")
    if lengths is not None:
        df = df.join(lengths, "run_id", "left")
    else:
        df = df.select("*", *[F.lit(None).cast("double").alias(c) for c in ("average_read_length", "insert_size_mean", "insert_size_sd")])
    if rollup is not None:
        df = df.join(rollup, "run_id", "left")
    else:
        df = df.select("*", _zero().alias("total_mapped"), _zero().alias("contigs_with_mapped"))
    if qc is not None:
        df = df.join(qc, "run_id", "left")
    else:
        df = df.select("*", _zero().alias("pass"), _zero().alias("warn"), _zero().alias("fail"))
    total = _count("total")
    cols = {
        "sample_id": F.col("run_id"),
        "sample_name": F.col("sample_name"),
        "total_reads": total,
        "mapped_reads": _count("mapped"),
        "mapping_rate": safe_rate(_count("mapped"), total),
        "properly_paired_reads": _count("properly_paired"),
        "properly_paired_rate": safe_rate(_count("properly_paired"), total),
        "duplicate_reads": _count("duplicates"),
        "duplicate_rate": safe_rate(_count("duplicates"), total),
        "singletons": _count("singletons"),
        "singleton_rate": safe_rate(_count("singletons"), total),
        "average_read_length": F.col("average_read_length").cast("double"),
        "insert_size_mean": F.col("insert_size_mean").cast("double"),
        "insert_size_sd": F.col("insert_size_sd").cast("double"),
        "idxstats_total_mapped": _count("total_mapped"),
        "idxstats_ref_with_mapped": _count("contigs_with_mapped"),
        "fastqc_pass": _count("pass"),
        "fastqc_warn": _count("warn"),
        "fastqc_fail": _count("fail"),
        "cram_path": F.concat(F.lit(cram_root.rstrip("/") + "/run_id="), F.col("run_id")),
        "timestamp": F.lit(float(now)).cast("double"),
    }
    return df.select(*[cols[n].cast(t).alias(n) for n, t in schemas.METRIC_COLUMNS])


def latest_records(summary: DataFrame) -> DataFrame:
    """The latest record of each run; one without a timestamp counts as oldest."""
    at = F.coalesce("timestamp", F.lit(float("-inf"))).alias("_at")
    others = [c for c in summary.columns if c != "sample_id"]
    return summary.groupBy("sample_id").agg(F.max(F.struct(at, *others)).alias("m")).select("sample_id", *(f"m.{c}" for c in others))


def merge_replicates(summary: DataFrame) -> DataFrame:
    """One row per sample: counts summed over its runs, rates of the sums, mean read length weighted by reads.

    Runs without a sample name, or named UNKNOWN, are not known to belong
    together and stay apart.
    """
    counts = ["total_reads", "mapped_reads", "properly_paired_reads", "duplicate_reads", "singletons"]
    known = F.coalesce(F.col("sample_name") != "UNKNOWN", F.lit(False))
    measured = F.col("average_read_length").isNotNull() & (F.col("total_reads") > 0)
    merged = latest_records(summary).groupBy(F.when(known, F.col("sample_name")).alias("_sample"), F.when(~known, F.col("sample_id")).alias("_run")).agg(
        F.min("sample_id").alias("first_run_id"),
        F.min("sample_name").alias("sample_name"),
        F.count("*").alias("runs"),
        *(F.sum(_count(c)).alias(c) for c in counts),
        F.try_divide(F.sum(F.when(measured, F.col("average_read_length") * F.col("total_reads"))), F.sum(F.when(measured, F.col("total_reads")))).alias("average_read_length"),
    )
    rates = {"mapping_rate": "mapped_reads", "properly_paired_rate": "properly_paired_reads", "duplicate_rate": "duplicate_reads", "singleton_rate": "singletons"}
    return merged.select("first_run_id", "sample_name", "runs", *counts, *(safe_rate(F.col(c), F.col("total_reads")).alias(r) for r, c in rates.items()), "average_read_length")


def outliers(summary: DataFrame, z: float = 3.0) -> DataFrame:
    """Runs whose rates or insert size stand out from the cohort.

    For each metric, a robust z-score against the cohort median and median
    absolute deviation (``percentile_approx``, one pass with a bounded
    sketch): |x - median| / (1.4826 * MAD).  A run is listed once per metric
    whose score exceeds `z`.  Where more than half of the runs share one value,
    the deviation is 0 and every other value has an infinite score.  Only the
    latest record of each run is used; one without a timestamp counts as oldest.
    """
    metrics = ["mapping_rate", "properly_paired_rate", "duplicate_rate", "singleton_rate", "insert_size_mean", "average_read_length"]
    latest = latest_records(summary).select("sample_id", *metrics)
    long = latest.select("sample_id", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    centre = long.groupBy("metric").agg(F.percentile_approx("value", 0.5, 10000).alias("median"))
    dev = long.join(centre, "metric").withColumn("absdev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy("metric").agg(F.percentile_approx("absdev", 0.5, 10000).alias("mad"))
    scored = dev.join(mad, "metric").withColumn(
        "score",
        F.when(F.col("mad") > 0, F.col("absdev") / (F.col("mad") * F.lit(1.4826))).when(F.col("absdev") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)),
    )
    return scored.where(F.col("score") > z).select(
        "sample_id", "metric", "value", "median", "mad", "score"
    )
