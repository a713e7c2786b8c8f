"""The whole batch: raw inputs in, one committed metrics record per run and a summary out.

Order of work, per run and stage (``run_stage_status``):

1. status and quarantine: which runs are done, which stage each needs, and
   which cannot finish; the failures table is overwritten each batch;
2. runs with kept alignments: store them per run in coordinate order, store
   their statistics, reduce to records;
3. runs with kept reports: reduce the reports to records;
4. runs with reads only: map, pair, store the new alignments with their read
   group, check read quality, reduce to records;
5. compile the summary from all committed records.

Each of the stages 2 to 4 commits its records, which are its runs' done
markers, as soon as it ends, so a batch that stops later keeps them.  Reads
are parsed only for runs that wait to be mapped.  The seed index and the list
of mapped runs are kept by a fingerprint of the genome and reused by later
batches writing to the same output folder.  Everything runs as Spark jobs;
only the per-run outcome table, one row per run, is checkpointed to cut its
lineage before the records are committed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch import schemas
from helixbatch.operators import alignment_stats as stats
from helixbatch.operators import batch_status, mapping, metrics, read_qc, reports
from helixbatch.plans.tables import Inputs
from helixbatch.session import cut_lineage, materialise, temporary_tables
from helixbatch.sinks import stores
from helixbatch.sources import fastq, genome, manifest, qc_archives, records, sam

ALIGNMENT_SCHEMA = (
    "read_id string, line_no bigint, flag int, contig string, pos bigint, mapq int, "
    "mate_contig string, tlen bigint, read_len int, nm int, ref_end bigint, run_id string"
)
MAPPED_SCHEMA = (
    "read_id string, mate int, flag int, contig string, pos bigint, mapq int, mate_contig string, "
    "tlen bigint, read_len int, nm int, read_group string, run_id string"
)


@dataclass(frozen=True)
class BatchFolders:
    """Where one batch's outputs live (a shared folder on a cluster)."""

    root: str

    def __getattr__(self, name: str) -> str:
        parts = {
            "alignments": "alignments",
            "mapped": "mapped",
            "flag_stats": "stats/flag_counts",
            "length_stats": "stats/length_stats",
            "contig_stats": "stats/contig_counts",
            "records": "metrics/records",
            "failures": "failures",
            "summary_parquet": "metrics/sample_metrics.parquet",
            "summary_csv": "metrics/sample_metrics_csv",
            "index": "index/places",
            "mapped_runs": "index/mapped_runs",
        }
        if name in parts:
            return f"{self.root.rstrip('/')}/{parts[name]}"
        raise AttributeError(name)


def store_alignment_stats(alignments: DataFrame, contigs: DataFrame, out: BatchFolders) -> None:
    """Per-run flag counts, length statistics and contig counts, each stored per run."""
    stores.write_per_run(stats.flag_counts(alignments), out.flag_stats)
    stores.write_per_run(stats.length_stats(alignments), out.length_stats)
    stores.write_per_run(stats.contig_counts(alignments, contigs), out.contig_stats)


def stored_run_stats(spark: SparkSession, out: BatchFolders) -> DataFrame:
    """Read the stored statistics back as one row per run."""
    flags = spark.read.schema(", ".join(["run_id string", *(f"{n} long" for n in stats.COUNT_NAMES)])).parquet(out.flag_stats).select("run_id", *stats.COUNT_NAMES)
    lengths = spark.read.schema("run_id string, average_read_length double, insert_size_mean double, insert_size_sd double").parquet(out.length_stats).select("run_id", "average_read_length", "insert_size_mean", "insert_size_sd")
    per_contig = spark.read.schema("run_id string, contig string, mapped long").parquet(out.contig_stats)
    mapped = per_contig.where(F.col("contig") != "*").groupBy("run_id").agg(
        F.sum("mapped").cast("bigint").alias("total_mapped"),
        F.count_if(F.col("mapped") > 0).cast("bigint").alias("contigs_with_mapped"),
    )
    return flags.join(lengths, "run_id", "left").join(mapped, "run_id", "left")


def batch_failures(status: DataFrame, inputs: Inputs, parsed: DataFrame, with_qc: bool = True) -> DataFrame:
    """Runs that cannot be finished, with the first failing stage.

    parsed: FASTQ records of the runs to be mapped at least.  Without
    ``with_qc`` an unreadable QC archive is no failure.
    """
    errors = parsed.where(F.col("error").isNotNull()).select("file_name", "record_no", "error")
    consistency = fastq.mate_consistency(fastq.fastq_files(inputs.fastq_lines), fastq.reads_from_records(parsed))
    bad_reports = reports.flag_report_failures(inputs.report_lines).select(
        "run_id", F.format_string("flag report line %d: count '%s' is not an integer", F.col("line_no"), F.col("token")).alias("error")
    )
    return batch_status.quarantine(status, batch_status.read_failures(errors, consistency), bad_reports, qc_archives.unreadable_mate1(inputs.qc_archives).where(F.lit(with_qc)))


def records_of_aligned(runs: DataFrame, inputs: Inputs, out: BatchFolders, now: float, with_qc: bool = True) -> DataFrame:
    """Store the runs' kept alignments and their statistics; return the metrics records."""
    spark = runs.sparkSession
    headers = genome.contig_headers(inputs.genome_lines)
    recs = sam.sam_alignments(inputs.sam_lines, keep_cigar=True).join(runs.select("run_id"), "run_id", "left_semi")
    recs = recs.withColumn("ref_end", F.col("pos") + stats.reference_span(F.col("cigar")) - 1).drop("cigar")
    stores.write_sorted_by_run(recs, headers, out.alignments)
    stored = spark.read.schema(ALIGNMENT_SCHEMA).parquet(out.alignments).join(runs.select("run_id"), "run_id", "left_semi")
    store_alignment_stats(stored, headers.select("contig"), out)
    per_run = stored_run_stats(spark, out)
    return metrics.assemble(
        runs,
        per_run.select("run_id", *stats.COUNT_NAMES),
        per_run.select("run_id", "average_read_length", "insert_size_mean", "insert_size_sd"),
        per_run.select("run_id", "total_mapped", "contigs_with_mapped"),
        qc_archives.qc_tally(inputs.qc_archives) if with_qc else None,
        now,
        out.alignments,
    )


def records_of_reported(runs: DataFrame, inputs: Inputs, out: BatchFolders, now: float, with_qc: bool = True) -> DataFrame:
    """Metrics records of runs finished from their kept reports."""
    lines = inputs.report_lines
    return metrics.assemble(
        runs, reports.flagstat_counts(lines), reports.stats_report_values(lines), reports.idxstats_rollup(lines),
        qc_archives.qc_tally(inputs.qc_archives) if with_qc else None, now, out.alignments,
    )


def records_of_mapped(runs: DataFrame, reads: DataFrame, inputs: Inputs, out: BatchFolders, now: float, with_qc: bool = True) -> DataFrame:
    """Map the runs' reads, store the alignments and return the metrics records.

    Runs that an earlier batch has mapped to the same genome are not mapped again.
    """
    spark = runs.sparkSession
    reads = materialise(reads.join(runs.select("run_id"), "run_id", "left_semi"), "reads-to-map")
    headers = genome.contig_headers(inputs.genome_lines)
    chunks = materialise(genome.genome_chunks(inputs.genome_lines), "genome-chunks")
    key = genome.genome_key(chunks)
    mapped_runs, store = f"{out.mapped_runs}-{key}", f"{out.mapped}-{key}"
    todo = runs.select("run_id")
    if stores.exists(spark, mapped_runs):
        todo = todo.join(spark.read.schema("run_id string").parquet(mapped_runs), "run_id", "left_anti")
    todo = materialise(todo, "runs-to-map")
    if not todo.isEmpty():
        index = stores.stored_once(spark, f"{out.index}-{key}", lambda: mapping.kmer_index(chunks))
        windows = materialise(mapping.mapping_windows(chunks, headers), "genome-windows")
        paired = mapping.pair_mates(mapping.map_spots(reads.join(todo, "run_id", "left_semi"), index, windows, headers))
        tags = batch_status.read_group_tags(runs, fastq.fastq_files(inputs.fastq_lines))
        fresh = paired.join(tags.select("run_id", "read_group"), "run_id").select(
            "run_id", "read_id", "mate", "flag", "contig", "pos", "mapq", "mate_contig", "tlen", "read_len", "nm", "read_group"
        )
        stores.write_sorted_by_run(fresh, headers, store)
        todo.write.mode("append").parquet(mapped_runs)
    mapped = spark.read.schema(MAPPED_SCHEMA).parquet(store).join(runs.select("run_id"), "run_id", "left_semi")
    return metrics.assemble(
        runs,
        stats.flag_counts(mapped, rates=False),
        stats.length_stats(mapped),
        stats.contig_rollup(mapped),
        read_qc.qc_tally_from_modules(read_qc.read_qc_modules(reads)) if with_qc else None,
        now,
        store,
    )


def run_batch(
    spark: SparkSession, inputs: Inputs, out: BatchFolders, now: float | None = None, max_runs: int = 0, preview: bool = False,
    sample_column: int = manifest.SAMPLE_COL, with_qc: bool = True, with_summary: bool = True,
) -> DataFrame:
    """Run one batch and return the per-run outcome (skipped, failed, completed).

    ``sample_column`` is the manifest field (from 0) that names the sample.
    Without ``with_qc`` no QC verdicts are read or computed and their counts
    are 0; without ``with_summary`` only the records are written.  With
    ``preview`` the published summary is also printed, ordered by run.
    """
    now = time.time() if now is None else now
    with temporary_tables(spark):
        runs = manifest.first_runs(manifest.manifest_runs(inputs.manifest_lines, sample_column), max_runs)
        existing = inputs.metric_records
        files = fastq.fastq_files(inputs.fastq_lines)
        arts = batch_status.artifacts(
            files,
            sam.sam_runs(inputs.sam_lines),
            reports.report_runs(inputs.report_lines),
            qc_archives.qc_archive_runs(inputs.qc_archives),
            records.done_runs(stores.record_files(spark, existing, out.records)),
        )
        status = materialise(batch_status.stage_status(runs, arts), "stage-status")

        # Only the reads of runs to be mapped are parsed, once for both the checks and the mapping.
        waiting = materialise(files.join(status.where("next_stage = 'map'").select("run_id"), "run_id").select("file_name"), "files-to-read")
        parsed = materialise(fastq.fastq_records(inputs.fastq_lines.join(waiting, "file_name", "left_semi")), "fastq-records")
        batch_failures(status, inputs, parsed, with_qc).write.mode("overwrite").parquet(out.failures)
        failures = spark.read.schema(schemas.FAILURES).parquet(out.failures)

        todo = cut_lineage(status.join(failures.select("run_id"), "run_id", "left_anti").select("run_id", "next_stage"))
        outcome = cut_lineage(batch_status.run_outcomes(status, failures))
        stages = {r.next_stage for r in todo.select("next_stage").distinct().collect()}
        work = {
            "metrics_from_alignments": lambda part: records_of_aligned(part, inputs, out, now, with_qc),
            "metrics_from_reports": lambda part: records_of_reported(part, inputs, out, now, with_qc),
            "map": lambda part: records_of_mapped(part, fastq.reads_from_records(parsed), inputs, out, now, with_qc),
        }
        for stage, finish in work.items():
            if stage in stages:
                part = materialise(runs.join(todo.where(F.col("next_stage") == stage).select("run_id"), "run_id"), "stage-runs")
                stores.commit_records(finish(part), existing, out.records)

        if with_summary:
            summary = records.summary_rows(stores.record_files(spark, existing, out.records))
            stores.write_summary(summary, out.summary_parquet, out.summary_csv, preview)
        return outcome
