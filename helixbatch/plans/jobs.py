"""Named jobs of the batch, each a function of ``(spark, root)``.

``root`` is the folder holding the input tables (see :mod:`helixbatch.plans.tables`).
Every job returns a lazy DataFrame; jobs that publish a store write it under
the session's checkpoint folder and return the rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch import schemas
from helixbatch.operators import alignment_stats as stats
from helixbatch.operators import assembly, batch_status, breakpoints, duplicates, genotypes, mapping, metrics, pileup, read_qc, region_depth, reports, trimming
from helixbatch.plans.batch import ALIGNMENT_SCHEMA, MAPPED_SCHEMA, BatchFolders, batch_failures, run_batch, store_alignment_stats, stored_run_stats
from helixbatch.plans.tables import Inputs
from helixbatch.session import checkpoint_root, materialise, work_path
from helixbatch.sinks import stores
from helixbatch.sources import fastq, genome, manifest, qc_archives, records, sam
from helixbatch.streaming import summary_stream

# Default region read by region_alignments.
REGION = ("chr2", 1001, 15000)
FIRST_RUNS_LIMIT = 25
# Fixed record time of the jobs that compute metrics records (2026-01-01 UTC),
# so that their output is reproducible; the batch itself passes the clock.
RECORD_TIME = 1767225600.0
CRAM_ROOT = "alignments"


# -- manifest -----------------------------------------------------------------


def manifest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every valid manifest line: accession, sample name, line number."""
    return manifest.manifest_runs(Inputs(spark, root).manifest_lines)


def batch_runs(spark: SparkSession, root: str, max_runs: int = 0) -> DataFrame:
    """The runs of one batch: first manifest line per accession after the limit."""
    return manifest.first_runs(manifest_runs(spark, root), max_runs)


def first_runs(spark: SparkSession, root: str) -> DataFrame:
    """The first 25 valid manifest lines, then one row per accession."""
    return batch_runs(spark, root, FIRST_RUNS_LIMIT)


def manifest_repeated_accessions(spark: SparkSession, root: str) -> DataFrame:
    """Accessions listed more than once, and whether their sample names disagree."""
    return manifest.repeated_accessions(manifest_runs(spark, root))


# -- existing alignments ------------------------------------------------------


def sam_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Typed alignment records from the kept SAM files."""
    return sam.sam_alignments(Inputs(spark, root).sam_lines)


def sam_record_errors(spark: SparkSession, root: str) -> DataFrame:
    """SAM lines that are not readable records."""
    return sam.sam_record_errors(Inputs(spark, root).sam_lines)


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run primary flag counts and rates from the kept alignments."""
    return stats.flag_counts(sam_alignments(spark, root), primary_only=True)


def flag_counts_all_records(spark: SparkSession, root: str) -> DataFrame:
    """Per run flag counts that include secondary and supplementary records."""
    return stats.flag_counts(sam_alignments(spark, root), primary_only=False, rates=False)


def length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per run read length and insert size statistics from the kept alignments."""
    return stats.length_stats(sam_alignments(spark, root))


def contig_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run and contig mapped and unmapped records, all genome contigs listed."""
    contigs = genome.contig_headers(Inputs(spark, root).genome_lines).select("contig")
    return stats.contig_counts(sam_alignments(spark, root), contigs)


def contig_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per run mapped total and number of contigs with mapped records."""
    return stats.contig_rollup(sam_alignments(spark, root))


def region_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Records of every run overlapping the default region, read from the store, which skips what lies elsewhere."""
    return stats.region_from_store(_stored_alignments(spark, root), *REGION).select("run_id", "line_no", "read_id", "flag", "pos", "mapq")


def read_group_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether each SAM file's read-group sample equals the manifest sample name."""
    inp = Inputs(spark, root)
    runs = manifest.first_line_per_run(manifest.manifest_runs(inp.manifest_lines))
    files = sam.sam_runs(inp.sam_lines)
    header = sam.read_group_samples(inp.sam_lines)
    return (
        runs.join(files, "run_id")
        .join(header, "run_id", "left")
        .select(
            "run_id",
            "sample_name",
            "header_sample",
            F.coalesce(F.col("header_sample") == F.col("sample_name"), F.lit(False)).alias("agrees"),
        )
    )


# Unmapped, secondary, failed by the machine's own checks, duplicate or supplementary.
NOT_COUNTED = 4 + 256 + 512 + 1024 + 2048


def variant_sites(spark: SparkSession, root: str) -> DataFrame:
    """Genome positions where the kept alignments of all runs disagree with the genome."""
    inp = Inputs(spark, root)
    placed = sam.placed_records(inp.sam_lines, NOT_COUNTED, min_mapq=20).where(F.col("seq").isNotNull())
    return pileup.variant_sites(placed, genome.genome_chunks(inp.genome_lines))


def region_depth_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """1000-base windows where a run's kept alignments are far more or fewer than the other runs suggest."""
    inp = Inputs(spark, root)
    recs = sam_alignments(spark, root).where(F.col("flag").bitwiseAND(NOT_COUNTED) == 0)
    return region_depth.depth_anomalies(recs, genome.contig_lengths(inp.genome_lines))


def structural_breakpoints(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distant places that several read pairs of the kept alignments join, as rearranged genomes do."""
    unexpected = NOT_COUNTED + 2 + 8  # neither placed as expected nor with an unmapped mate
    return breakpoints.breakpoints(sam.placed_records(Inputs(spark, root).sam_lines, unexpected, min_mapq=20))


# -- genome -------------------------------------------------------------------


def genome_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The genome as 1000-base chunk rows per contig."""
    return genome.genome_chunks(Inputs(spark, root).genome_lines)


def contig_lengths(spark: SparkSession, root: str) -> DataFrame:
    """The contig catalogue: name, header order and length."""
    return genome.contig_lengths(Inputs(spark, root).genome_lines)


# -- kept tool reports --------------------------------------------------------


def flagstat_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five counts per kept flag report, by the report line rules."""
    return reports.flagstat_counts(Inputs(spark, root).report_lines)


def stats_report_values(spark: SparkSession, root: str) -> DataFrame:
    """Read length and insert size values per kept stats report."""
    return reports.stats_report_values(Inputs(spark, root).report_lines)


def idxstats_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mapped total and contigs with reads per kept contig report."""
    return reports.idxstats_rollup(Inputs(spark, root).report_lines)


def report_alignment_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether kept flag reports agree with counts recounted from alignments."""
    return reports.agreement(flagstat_counts(spark, root), flag_counts(spark, root))


# -- QC archives --------------------------------------------------------------


def qc_archive_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per-module verdicts of every readable QC archive."""
    return qc_archives.qc_archive_verdicts(Inputs(spark, root).qc_archives).drop("line_idx")


def qc_verdict_tally(spark: SparkSession, root: str) -> DataFrame:
    """Per run, PASS, WARN and FAIL verdicts of the mate-1 archive."""
    return qc_archives.qc_tally(Inputs(spark, root).qc_archives)


def qc_archive_errors(spark: SparkSession, root: str) -> DataFrame:
    """QC archives that cannot be read."""
    return qc_archives.qc_archive_errors(Inputs(spark, root).qc_archives)


def qc_module_overview(spark: SparkSession, root: str) -> DataFrame:
    """How often each QC module passes, warns or fails, per mate."""
    verdicts = qc_archives.qc_archive_verdicts(Inputs(spark, root).qc_archives)
    return qc_archives.module_overview(verdicts)


# -- committed records --------------------------------------------------------


def summary_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readable committed records as summary rows (not published)."""
    return records.summary_rows(Inputs(spark, root).metric_records)


def metric_record_errors(spark: SparkSession, root: str) -> DataFrame:
    """Committed record files that the summary cannot read."""
    return records.record_errors(Inputs(spark, root).metric_records)


def orphan_metric_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of runs the manifest no longer lists, and runs with several record files."""
    inp = Inputs(spark, root)
    recs = records.readable_records(inp.metric_records)
    listed = manifest.manifest_runs(inp.manifest_lines).select(F.col("run_id").alias("sample_id")).distinct()
    per_run = recs.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("files"), F.max("timestamp").alias("latest_timestamp")
    )
    flagged = per_run.join(listed.withColumn("in_manifest", F.lit(True)), "sample_id", "left").select(
        "sample_id", "files", F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"), "latest_timestamp"
    )
    return flagged.where(~F.col("in_manifest") | (F.col("files") >= 2))


def pending_runs(spark: SparkSession, root: str) -> DataFrame:
    """Manifest runs of the batch that have no committed record yet."""
    done = records.done_runs(Inputs(spark, root).metric_records)
    return batch_runs(spark, root).join(done, "run_id", "left_anti").select(*[c.split()[0] for c in schemas.RUNS.split(", ")])


# -- reads and read QC --------------------------------------------------------


def _fastq_records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed four-line records (good and malformed), written once for jobs that read them repeatedly."""
    return materialise(fastq.fastq_records(Inputs(spark, root).fastq_lines), "fastq-records")


def _reads(spark: SparkSession, root: str) -> DataFrame:
    return fastq.reads_from_records(_fastq_records(spark, root))


def fastq_reads(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed reads of every mate file."""
    return fastq.fastq_reads(Inputs(spark, root).fastq_lines)


def fastq_record_errors(spark: SparkSession, root: str) -> DataFrame:
    """Malformed four-line records, by file and record number."""
    return fastq.fastq_record_errors(Inputs(spark, root).fastq_lines)


def mate_file_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per run: both mate files present and holding the same spots."""
    lines = Inputs(spark, root).fastq_lines
    return fastq.mate_consistency(fastq.fastq_files(lines), fastq.fastq_reads(lines))


def read_length_range(spark: SparkSession, root: str) -> DataFrame:
    """Per run and mate read counts, bases and length range."""
    return read_qc.read_length_range(fastq_reads(spark, root))


def per_base_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per run, mate and position mean base quality."""
    return read_qc.per_base_quality(read_qc.position_profile(fastq_reads(spark, root)))


def n_content_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Per run, mate and position share of uncalled bases."""
    return read_qc.n_content_by_position(read_qc.position_profile(fastq_reads(spark, root)))


def base_composition_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Per run, mate and position shares of A, C, G, T and N."""
    return read_qc.base_composition_by_position(read_qc.position_profile(fastq_reads(spark, root)))


def read_mean_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per run and mate mean of per-read mean quality and low-quality reads."""
    return read_qc.read_mean_quality(fastq_reads(spark, root))


def sequence_duplication_level(spark: SparkSession, root: str) -> DataFrame:
    """Per run and mate exact distinct sequences and duplication."""
    return read_qc.sequence_duplication_level(fastq_reads(spark, root))


def approx_duplication_level(spark: SparkSession, root: str) -> DataFrame:
    """Per run and mate sketched distinct sequences and duplication."""
    return read_qc.approx_duplication_level(fastq_reads(spark, root))


def read_qc_modules(spark: SparkSession, root: str) -> DataFrame:
    """Six read-QC verdicts per run and mate."""
    return read_qc.read_qc_modules(_reads(spark, root))


def qc_tally_from_reads(spark: SparkSession, root: str) -> DataFrame:
    """Per run, mate-1 read-QC verdict counts computed from the reads."""
    return read_qc.qc_tally_from_modules(read_qc_modules(spark, root))


# -- batch status -------------------------------------------------------------


def _status(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    arts = batch_status.artifacts(
        fastq.fastq_files(inp.fastq_lines),
        sam.sam_runs(inp.sam_lines),
        reports.report_runs(inp.report_lines),
        qc_archives.qc_archive_runs(inp.qc_archives),
        records.done_runs(inp.metric_records),
    )
    return batch_status.stage_status(batch_runs(spark, root), arts)


def run_stage_status(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest run: existing inputs and outputs, and the next stage."""
    return _status(spark, root)


def _failures(spark: SparkSession, root: str, status: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    return batch_failures(status, Inputs(spark, root), _fastq_records(spark, root) if parsed is None else parsed)


def run_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every run the batch cannot finish, with the first failing stage; the failures table is overwritten and read back."""
    path = f"{checkpoint_root(spark)}/failures"
    _failures(spark, root, _status(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.FAILURES).parquet(path)


def batch_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Runs counted as skipped, failed or completed."""
    status = _status(spark, root)
    return batch_status.outcome(status, _failures(spark, root, status))


def read_group_tags(spark: SparkSession, root: str) -> DataFrame:
    """Read-group tag of each run that has both mate files."""
    return batch_status.read_group_tags(batch_runs(spark, root), fastq.fastq_files(Inputs(spark, root).fastq_lines))


# -- metrics records ----------------------------------------------------------


def metrics_from_alignments(spark: SparkSession, root: str, now: float = RECORD_TIME) -> DataFrame:
    """21-column records of runs that have kept alignments and no record yet."""
    inp = Inputs(spark, root)
    runs = (
        batch_runs(spark, root)
        .join(sam.sam_runs(inp.sam_lines), "run_id")
        .join(records.done_runs(inp.metric_records), "run_id", "left_anti")
        .join(qc_archives.unreadable_mate1(inp.qc_archives), "run_id", "left_anti")
    )
    per_run = stats.run_stats(sam.sam_alignments(inp.sam_lines))
    return metrics.assemble(
        runs,
        per_run.select("run_id", *stats.COUNT_NAMES),
        per_run.select("run_id", "average_read_length", "insert_size_mean", "insert_size_sd"),
        per_run.select("run_id", "total_mapped", "contigs_with_mapped"),
        qc_archives.qc_tally(inp.qc_archives),
        now,
        CRAM_ROOT,
    )


def metrics_from_reports(spark: SparkSession, root: str, now: float = RECORD_TIME) -> DataFrame:
    """21-column records of runs finished from their kept reports and QC archive."""
    inp = Inputs(spark, root)
    lines = inp.report_lines
    runs = (
        batch_runs(spark, root)
        .join(reports.exact_report_runs(lines), "run_id")
        .join(records.done_runs(inp.metric_records), "run_id", "left_anti")
        .join(reports.flag_report_failures(lines).select("run_id"), "run_id", "left_anti")
        .join(qc_archives.unreadable_mate1(inp.qc_archives), "run_id", "left_anti")
    )
    idx = reports.idxstats_rollup(lines)
    return metrics.assemble(
        runs,
        reports.flagstat_counts(lines),
        reports.stats_report_values(lines),
        idx,
        qc_archives.qc_tally(inp.qc_archives),
        now,
        CRAM_ROOT,
    )


def run_metric_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose latest committed metrics stand out from the cohort."""
    return metrics.outliers(records.summary_rows(Inputs(spark, root).metric_records))


def replicate_merge(spark: SparkSession, root: str) -> DataFrame:
    """The committed metrics of runs that sequenced the same sample, as one row per sample."""
    return metrics.merge_replicates(records.summary_rows(Inputs(spark, root).metric_records))


# -- mapping new runs ---------------------------------------------------------


def _genome_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines = Inputs(spark, root).genome_lines
    return genome.genome_chunks(lines), genome.contig_headers(lines)


def _stored_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Genome chunks written once: the overlapped windows join the chunks with
    themselves, and index and windows both read them, so the FASTA lines are
    parsed and ordered once instead of once per side and consumer."""
    chunks, _ = _genome_parts(spark, root)
    return materialise(chunks, "genome-chunks")


def reads_to_map(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Well-formed reads of runs that have both mate files."""
    lines = Inputs(spark, root).fastq_lines
    files = fastq.fastq_files(lines)
    paired = files.groupBy("run_id").agg(F.count_distinct("mate").alias("_m")).where(F.col("_m") == 2).select("run_id")
    reads = fastq.fastq_reads(lines) if parsed is None else fastq.reads_from_records(parsed)
    # one row per run, sent to all tasks so that the reads need not be shuffled for it
    return reads.join(F.broadcast(paired), "run_id", "left_semi")


def _spots(spark: SparkSession, root: str, reads: DataFrame | None = None) -> DataFrame:
    """Best placements of the stored `reads` by spot, by default those of all runs to be mapped."""
    headers = materialise(_genome_parts(spark, root)[1], "contigs")
    chunks = _stored_chunks(spark, root)
    index = stores.stored_once(spark, f"{checkpoint_root(spark)}/wide-places-{genome.genome_key(chunks)}", lambda: mapping.kmer_index(chunks))
    windows = materialise(mapping.mapping_windows(chunks, headers), "genome-windows")
    return mapping.map_spots(materialise(reads_to_map(spark, root), "reads-to-map") if reads is None else reads, index, windows, headers)


def _placements(spark: SparkSession, root: str, reads: DataFrame | None = None) -> DataFrame:
    """Best placement of each read."""
    return mapping.read_rows(_spots(spark, root, reads))


def map_reads(spark: SparkSession, root: str) -> DataFrame:
    """Best ungapped placement of every read of the runs to be mapped."""
    return _placements(spark, root).select("run_id", "read_id", "mate", "contig", "pos", "strand", "nm", "mapq")


def quality_aware_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Placements of the runs' reads after their unreliable ends are cut; kept counts the bases left."""
    reads = materialise(trimming.trim_ends(reads_to_map(spark, root)), "trimmed-reads")
    return _placements(spark, root, reads).select("run_id", "read_id", "mate", F.col("read_len").alias("kept"), "contig", "pos", "strand", "nm", "mapq")


def pair_mates(spark: SparkSession, root: str) -> DataFrame:
    """Pair flags, mate placement and insert size of every mapped spot."""
    paired = mapping.pair_mates(_spots(spark, root))
    return paired.select("run_id", "read_id", "mate", "flag", "contig", "pos", "mate_contig", "mate_pos", "tlen")


def _mapped_records(spark: SparkSession, root: str, reads: DataFrame | None = None) -> DataFrame:
    """Paired alignment records of the newly mapped runs, written once for their several summaries."""
    return materialise(mapping.pair_mates(_spots(spark, root, reads)), "mapped-records")


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every newly mapped pair with the best pair among its PCR copies."""
    reads = materialise(reads_to_map(spark, root), "reads-to-map")
    return duplicates.mark_duplicates(_placements(spark, root, reads), reads)


def duplicate_read_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per newly mapped run, the reads that are PCR copies and their share."""
    return duplicates.duplicate_rates(mark_duplicates(spark, root))


def _cohort(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The runs' surely placed reads, those without PCR copies, the genome's chunks and the sites where the cohort varies."""
    reads = materialise(reads_to_map(spark, root), "reads-to-map")
    placed = materialise(_placements(spark, root, reads), "placements")
    copies = duplicates.mark_duplicates(placed, reads).where("duplicate").select("run_id", "read_id")
    aligned = materialise(genotypes.reads_on_genome(placed, reads), "reads-on-genome")
    single = materialise(aligned.join(copies, ["run_id", "read_id"], "left_anti"), "single-reads")
    chunks = _stored_chunks(spark, root)
    return aligned, single, chunks, materialise(genotypes.cohort_sites(single, chunks), "cohort-sites")


def cohort_genotypes(spark: SparkSession, root: str) -> DataFrame:
    """Genotype of each newly mapped run at every site where the cohort varies."""
    _, single, _, sites = _cohort(spark, root)
    return genotypes.call_genotypes(single, sites)


def sample_mixups(spark: SparkSession, root: str) -> DataFrame:
    """How far the genotypes of every two runs agree, and whether they are named as one sample."""
    called = materialise(cohort_genotypes(spark, root), "genotypes")
    return genotypes.compare_runs(called, manifest.first_line_per_run(manifest_runs(spark, root)))


def base_quality_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per run, mate and base quality, how often such bases differ from the genome outside the sites where the cohort varies."""
    aligned, _, chunks, sites = _cohort(spark, root)
    return genotypes.quality_calibration(aligned, chunks, sites)


def genome_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run and contig, how much of the genome the run's kept or new alignments cover and how deeply."""
    inp = Inputs(spark, root)
    kept = sam.placed_records(inp.sam_lines, NOT_COUNTED).select("run_id", "contig", "pos", "cigar")
    mapped = materialise(_placements(spark, root), "placements").join(sam.sam_runs(inp.sam_lines), "run_id", "left_anti")
    fresh = mapped.where(F.col("pos").isNotNull()).select("run_id", "contig", "pos", F.concat(F.col("read_len").cast("string"), F.lit("M")).alias("cigar"))
    runs = sam_alignments(spark, root).select("run_id").union(mapped.select("run_id")).distinct()
    aligned = kept.unionByName(fresh).withColumn("seq", F.lit(None).cast("string"))
    return pileup.genome_coverage(aligned, _stored_chunks(spark, root), genome.contig_lengths(inp.genome_lines), runs)


def novel_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences assembled from the pairs of all runs of which neither mate matches the genome."""
    reads = materialise(reads_to_map(spark, root), "reads-to-map")
    foreign = _spots(spark, root, reads).where("m1 IS NOT NULL AND m2 IS NOT NULL AND m1.contig IS NULL AND m2.contig IS NULL")
    spots = materialise(foreign.select("run_id", "read_id", F.monotonically_increasing_id().alias("spot")), "foreign-spots")
    return assembly.assemble(reads.join(spots, ["run_id", "read_id"]).select("run_id", "spot", "seq"))


def mapped_run_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per newly mapped run, the five flag counts and four rates."""
    return stats.flag_counts(_mapped_records(spark, root), primary_only=True)


def mapped_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per newly mapped run, mean read length and insert size statistics."""
    return stats.length_stats(_mapped_records(spark, root))


def mapped_contig_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per newly mapped run and genome contig, mapped and unmapped records."""
    _, headers = _genome_parts(spark, root)
    return stats.contig_counts(_mapped_records(spark, root), headers.select("contig"))


def seed_index(spark: SparkSession, root: str) -> DataFrame:
    """The 16-mer seed table, stored once per genome, without k-mers that repeat more than twice."""
    chunks = _stored_chunks(spark, root)
    path = f"{checkpoint_root(spark)}/seed-index-{genome.genome_key(chunks)}"
    return stores.stored_once(spark, path, lambda: mapping.seed_index(mapping.kmer_hits(chunks)))


def repeat_seeds(spark: SparkSession, root: str) -> DataFrame:
    """16-mers too repetitive to serve as seeds, with their hit counts."""
    return mapping.repeat_seeds(_stored_chunks(spark, root))


# -- stores and the whole batch -----------------------------------------------


def _stored_alignments(spark: SparkSession, root: str) -> DataFrame:
    """The store of the kept alignments, written when the first job needs it and kept by a fingerprint of their lines.

    A one-row table names the finished store, so one that was left unfinished is never read.
    """
    inp = Inputs(spark, root)
    lines = inp.sam_lines.agg(F.count("*").alias("n"), F.sum(F.xxhash64("file_name", "line_no", "line").cast("decimal(20,0)")).alias("hash")).first()

    def build() -> DataFrame:
        path = work_path(spark, "alignment-store")
        recs = sam.sam_alignments(inp.sam_lines, keep_cigar=True)
        recs = recs.withColumn("ref_end", F.col("pos") + stats.reference_span(F.col("cigar")) - 1).drop("cigar")
        stores.write_sorted_by_run(recs, genome.contig_headers(inp.genome_lines), path)
        return spark.createDataFrame([(path,)], "path string")

    named = stores.stored_once(spark, f"{checkpoint_root(spark)}/alignments-of-{lines['n']}-{int(lines['hash'] or 0) & (2**64 - 1):016x}", build)
    store = spark.read.schema(ALIGNMENT_SCHEMA).parquet(named.first()["path"])
    return store.withColumn("run_id", F.coalesce("run_id", F.lit("")))  # a folder name cannot be empty


def alignment_store(spark: SparkSession, root: str) -> DataFrame:
    """Kept alignments stored per run in coordinate order, read back from the store."""
    return _stored_alignments(spark, root).select(*schemas.ALIGNMENT_COLUMNS)


def run_stats_store(spark: SparkSession, root: str) -> DataFrame:
    """Per-run flag counts, length statistics and contig counts, stored and read back."""
    inp = Inputs(spark, root)
    out = BatchFolders(work_path(spark, "run-stats"))
    store_alignment_stats(sam.sam_alignments(inp.sam_lines), genome.contig_headers(inp.genome_lines).select("contig"), out)
    return stored_run_stats(spark, out).select("run_id", *stats.COUNT_NAMES, "average_read_length", "insert_size_mean", "insert_size_sd", "total_mapped")


def new_run_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignments of newly mapped runs with their read group, stored per run in coordinate order."""
    inp = Inputs(spark, root)
    tags = read_group_tags(spark, root)
    rows = _mapped_records(spark, root).join(tags.select("run_id", "read_group"), "run_id").select(
        "run_id", "read_id", "mate", "flag", "contig", "pos", "mapq", "mate_contig", "tlen", "read_len", "nm", "read_group"
    )
    path = work_path(spark, "new-alignments")
    stores.write_sorted_by_run(rows, genome.contig_headers(inp.genome_lines), path)
    return spark.read.schema(MAPPED_SCHEMA).parquet(path).select(
        "run_id", "read_id", "mate", "flag", "contig", "pos", "mapq", "mate_contig", "tlen", "read_len", "nm", "read_group"
    )


def summary_compile(spark: SparkSession, root: str) -> DataFrame:
    """All committed records published as the Parquet and one-file CSV summary; the Parquet read back."""
    out = BatchFolders(work_path(spark, "summary"))
    stores.write_summary(summary_rows(spark, root), out.summary_parquet, out.summary_csv, preview=True)
    return stores.read_summary(spark, out.summary_parquet)


def commit_metric_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of runs finished from alignments or reports, committed to the store; the store read back."""
    inp = Inputs(spark, root)
    out = BatchFolders(work_path(spark, "records"))
    from_reports = metrics_from_reports(spark, root).join(
        sam.sam_runs(inp.sam_lines).withColumnRenamed("run_id", "sample_id"), "sample_id", "left_anti"
    )
    fresh = metrics_from_alignments(spark, root).unionByName(from_reports)
    stores.commit_records(fresh, inp.metric_records, out.records)
    return records.summary_rows(stores.record_files(spark, inp.metric_records, out.records))


def incremental_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """The latest record per run, maintained by a stream over the committed records."""
    target = work_path(spark, "latest-summary")
    source = summary_stream.record_table_stream(spark, f"{root}/{{metric_records.parquet}}")  # as a pattern it may be a file or a folder
    summary_stream.run_latest_summary(source, target, target + "-checkpoint")
    return summary_stream.read_latest_summary(spark, target)


def metrics_from_reads(spark: SparkSession, root: str, now: float = RECORD_TIME) -> DataFrame:
    """21-column records of runs that have only reads: mapped, paired and read-QC checked."""
    parsed = _fastq_records(spark, root)
    status = _status(spark, root)
    failed = _failures(spark, root, status, parsed)
    runs = materialise(
        batch_runs(spark, root)
        .join(status.where(F.col("next_stage") == "map").select("run_id"), "run_id")
        .join(failed.select("run_id"), "run_id", "left_anti"),
        "runs-to-map",
    )
    reads = materialise(reads_to_map(spark, root, parsed).join(runs.select("run_id"), "run_id", "left_semi"), "reads-to-map")
    mapped = _mapped_records(spark, root, reads)
    return metrics.assemble(
        runs,
        stats.flag_counts(mapped, rates=False),
        stats.length_stats(mapped),
        stats.contig_rollup(mapped),
        read_qc.qc_tally_from_modules(read_qc.read_qc_modules(reads)),
        now,
        "mapped",
    )


def sample_metrics_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch into a fresh output folder; returns the published summary."""
    out = BatchFolders(work_path(spark, "batch"))
    run_batch(spark, Inputs(spark, root), out, now=RECORD_TIME)
    return stores.read_summary(spark, out.summary_parquet)


def batch_restart(spark: SparkSession, root: str) -> DataFrame:
    """Restart the batch over the same output folder: per run, what each attempt did.

    The first attempt resumes from the records earlier batches left (their
    unfinished writes ignored); the second attempt finds every completed run
    done and retries only the failed ones.
    """
    inp = Inputs(spark, root)
    out = BatchFolders(work_path(spark, "restart"))
    first = run_batch(spark, inp, out, now=RECORD_TIME)
    second = run_batch(spark, inp, out, now=RECORD_TIME + 1)
    return first.withColumnRenamed("outcome", "first_attempt").join(
        second.withColumnRenamed("outcome", "second_attempt"), "run_id", "full_outer"
    )


# -- further alignment summaries ----------------------------------------------


def insert_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per run, pairs in 50-base insert size bins from the kept alignments."""
    return stats.insert_size_histogram(sam_alignments(spark, root))


def mapq_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per run, primary mapped records by mapping quality."""
    return stats.mapq_distribution(sam_alignments(spark, root))
