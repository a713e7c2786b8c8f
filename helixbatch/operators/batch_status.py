"""What each manifest run already has, what the batch does next, and what fails.

Existence of inputs and outputs is gathered into one ``artifacts(run_id,
kind)`` table from the distinct file names of every input, then pivoted per
run with ``bool_or``; a run's stage follows from it.  All tables here have
one row per run (or per file), so they are small next to the reads and
alignments; joins between them are left to adaptive execution, which
broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("reads_1", "reads_2", "alignments", "reports", "qc", "record")
STAGES = ("skip", "metrics_from_alignments", "metrics_from_reports", "map", "missing_input")
PLATFORM = "ILLUMINA"


def artifacts(fastq_files: DataFrame, sam_runs: DataFrame, report_runs: DataFrame, qc_runs: DataFrame, done_runs: DataFrame) -> DataFrame:
    """``(run_id, kind)`` for every existing input or output of a run."""
    reads = fastq_files.select("run_id", F.concat(F.lit("reads_"), F.col("mate").cast("string")).alias("kind"))
    return (
        reads.unionByName(sam_runs.select("run_id", F.lit("alignments").alias("kind")))
        .unionByName(report_runs.select("run_id", F.lit("reports").alias("kind")))
        .unionByName(qc_runs.select("run_id", F.lit("qc").alias("kind")))
        .unionByName(done_runs.select("run_id", F.lit("record").alias("kind")))
    )


def stage_status(runs: DataFrame, arts: DataFrame) -> DataFrame:
    """Per run: which artifacts exist and the next stage of the batch."""
    flags = arts.groupBy("run_id").agg(*[F.bool_or(F.col("kind") == k).alias(f"has_{k}") for k in KINDS])
    has = {k: F.coalesce(F.col(f"has_{k}"), F.lit(False)) for k in KINDS}
    status = runs.select("run_id").join(flags, "run_id", "left").select(
        "run_id", *[has[k].alias(f"has_{k}") for k in KINDS]
    )
    nxt = (
        F.when(F.col("has_record"), F.lit("skip"))
        .when(F.col("has_alignments"), F.lit("metrics_from_alignments"))
        .when(F.col("has_reports"), F.lit("metrics_from_reports"))
        .when(F.col("has_reads_1") & F.col("has_reads_2"), F.lit("map"))
        .otherwise(F.lit("missing_input"))
    )
    return status.withColumn("next_stage", nxt)


def read_failures(record_errors: DataFrame, consistency: DataFrame) -> DataFrame:
    """Runs whose reads cannot be mapped: a malformed record, or mates with different spots."""
    from helixbatch.sources.fastq import FILE_PATTERN

    bad_records = record_errors.select(
        F.regexp_extract("file_name", FILE_PATTERN, 1).alias("run_id"),
        F.format_string("%s record %d: %s", F.col("file_name"), F.col("record_no"), F.col("error")).alias("error"),
        F.lit(0).alias("_order"),
    )
    unpaired = consistency.where((F.col("only_1") > 0) | (F.col("only_2") > 0)).select(
        "run_id",
        F.format_string("mate files differ: %d spots only in mate 1, %d only in mate 2", F.col("only_1"), F.col("only_2")).alias("error"),
        F.lit(1).alias("_order"),
    )
    both = bad_records.unionByName(unpaired)
    return both.groupBy("run_id").agg(F.min_by("error", F.struct("_order", "error")).alias("error"))


def quarantine(status: DataFrame, read_fail: DataFrame, report_fail: DataFrame, qc_fail: DataFrame) -> DataFrame:
    """The first failing stage of every run the batch cannot finish.

    Stages are tested in order: 'input' (nothing to work from), 'reads' (runs
    to be mapped), 'reports' (runs finished from kept reports), 'qc' (an
    unreadable mate-1 archive).  Runs already done never fail.
    """
    s = (
        status.select("run_id", "next_stage")
        .join(read_fail.select("run_id", F.col("error").alias("_reads")), "run_id", "left")
        .join(report_fail.select("run_id", F.col("error").alias("_reports")), "run_id", "left")
        .join(qc_fail.select("run_id", F.col("error").alias("_qc")), "run_id", "left")
    )
    stage = (
        F.when(F.col("next_stage") == "skip", F.lit(None))
        .when(F.col("next_stage") == "missing_input", F.lit("input"))
        .when((F.col("next_stage") == "map") & F.col("_reads").isNotNull(), F.lit("reads"))
        .when((F.col("next_stage") == "metrics_from_reports") & F.col("_reports").isNotNull(), F.lit("reports"))
        .when(F.col("_qc").isNotNull(), F.lit("qc"))
    )
    error = (
        F.when(F.col("stage") == "input", F.lit("no reads, alignments or reports for this run"))
        .when(F.col("stage") == "reads", F.col("_reads"))
        .when(F.col("stage") == "reports", F.col("_reports"))
        .when(F.col("stage") == "qc", F.col("_qc"))
    )
    return s.withColumn("stage", stage).where(F.col("stage").isNotNull()).select("run_id", "stage", error.alias("error"))


def run_outcomes(status: DataFrame, failures: DataFrame) -> DataFrame:
    """What the batch did with each run: skipped, failed or completed."""
    tagged = status.select("run_id", "has_record").join(failures.select("run_id", F.lit(True).alias("_failed")), "run_id", "left")
    label = (
        F.when(F.col("has_record"), F.lit("skipped"))
        .when(F.coalesce(F.col("_failed"), F.lit(False)), F.lit("failed"))
        .otherwise(F.lit("completed"))
    )
    return tagged.select("run_id", label.alias("outcome"))


def outcome(status: DataFrame, failures: DataFrame) -> DataFrame:
    """Runs counted by what the batch did."""
    return run_outcomes(status, failures).groupBy("outcome").agg(F.count(F.lit(1)).alias("runs"))


def read_group_tags(runs: DataFrame, fastq_files: DataFrame) -> DataFrame:
    """The read-group tag of each run to be mapped: ID run, SM manifest sample, PL ILLUMINA."""
    paired = fastq_files.groupBy("run_id").agg(F.count_distinct("mate").alias("_mates")).where(F.col("_mates") == 2)
    tag = F.concat_ws("\t", F.lit("@RG"), F.concat(F.lit("ID:"), F.col("run_id")), F.concat(F.lit("SM:"), F.col("sample_name")), F.lit(f"PL:{PLATFORM}"))
    return runs.join(paired.select("run_id"), "run_id").select("run_id", "sample_name", tag.alias("read_group"))
