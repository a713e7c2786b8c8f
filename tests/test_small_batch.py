"""A batch of nine runs, made up for these tests, with the rows that each job must return for it."""

import datetime
import gzip
import io
import os
import random
import zipfile

import pytest

from brute_force import revcomp
from helixbatch import schemas
from helixbatch.operators import duplicates, mapping, metrics, read_qc
from helixbatch.plans import jobs
from helixbatch.plans.batch import BatchFolders, run_batch
from helixbatch.plans.tables import Inputs
from helixbatch.session import checkpoint_root, work_path
from helixbatch.sinks import stores
from helixbatch.sources import records
from helixbatch.sources.files import FileInputs

GENOME = "".join(random.Random(5).choices("ACGT", k=400))


def read_lines(run, spots, mate, broken=False):
    lines = []
    for spot in spots:
        seq = GENOME[10:60] if mate == 1 else revcomp(GENOME[210:260])
        lines += [f"{'' if broken else '@'}{run}.{spot} {spot} length=50", seq, "+", "I" * 50]
    return [(f"{run}_{mate}.fastq", k + 1, line) for k, line in enumerate(lines)]


def sam_lines(run, sample):
    ends = [(99, 11, 211, 250), (147, 211, 11, -250)]
    lines = [f"@RG\tID:{run}\tSM:{sample}", *(f"{run}.1\t{flag}\tchr1\t{pos}\t60\t50M\t=\t{other}\t{tlen}\t*\t*" for flag, pos, other, tlen in ends)]
    return [(f"{run}.sam", k + 1, line) for k, line in enumerate(lines)]


def flag_report(run, total, mapped, proper, single, copies):
    lines = [f"{total} + 0 in total", f"{mapped} + 0 mapped (x)", f"{proper} + 0 properly paired (x)", f"{single} + 0 singletons (x)", f"{copies} + 0 duplicates"]
    return [(f"{run}.flagstat.txt", k + 1, line) for k, line in enumerate(lines)]


def archive(text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("summary.txt", text)
    return out.getvalue()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small") / "batch")
    when = datetime.datetime(2026, 3, 1)
    manifest = ["\t".join(["Run", *["x"] * 33]), *("\t".join([f"R{k}", *["x"] * 28, f"S{k}", *["x"] * 4]) for k in range(1, 10))]
    zips = [("R2", archive("PASS\tbasic\tf\nWARN\tother\tf\n")), ("R3", archive("FAIL\tbasic\tf\n")), ("R8", b"broken")]
    tables = {
        "manifest_lines": list(enumerate(manifest, 1)),
        "genome_lines": [(1, ">chr1 made up"), *((k // 50 + 2, GENOME[k : k + 50]) for k in range(0, 400, 50)), (20, ">chr2"), (21, "AC" * 20)],
        "fastq_lines": [*read_lines("R4", [1], 1), *read_lines("R4", [1], 2), *read_lines("R6", [1], 1, broken=True), *read_lines("R6", [1], 2), *read_lines("R9", [1, 2], 1), *read_lines("R9", [1], 2)],
        "sam_lines": [*sam_lines("R2", "S2"), *sam_lines("R8", "S1")],
        "report_lines": [*flag_report("R2", 2, 2, 2, 0, 1), *flag_report("R3", 10, 8, 6, 1, 2), *flag_report("R7", "NA", 1, 1, 1, 1)],
        "qc_archives": [(f"fastqc/{run}_1_fastqc.zip", when, len(data), bytearray(data)) for run, data in zips],
        "metric_records": [(f"metrics/samples/{run}.json", when, f'{{"sample_id": "{run}", "total_reads": 4, "timestamp": 7.0}}') for run in ("R1", "X9")],
    }
    shapes = {"manifest_lines": schemas.LINES, "genome_lines": schemas.LINES, "qc_archives": schemas.BINARY_FILES, "metric_records": schemas.TEXT_FILES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, shapes.get(name, schemas.FILE_LINES)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_status_of_each_run(spark, root):
    y, n = True, False
    assert rows(jobs.run_stage_status(spark, root)) == [
        ("R1", n, n, n, n, n, y, "skip"),
        ("R2", n, n, y, y, y, n, "metrics_from_alignments"),
        ("R3", n, n, n, y, y, n, "metrics_from_reports"),
        ("R4", y, y, n, n, n, n, "map"),
        ("R5", n, n, n, n, n, n, "missing_input"),
        ("R6", y, y, n, n, n, n, "map"),
        ("R7", n, n, n, y, n, n, "metrics_from_reports"),
        ("R8", n, n, y, n, y, n, "metrics_from_alignments"),
        ("R9", y, y, n, n, n, n, "map"),
    ]
    assert rows(jobs.run_quarantine(spark, root), "run_id", "stage") == [("R5", "input"), ("R6", "reads"), ("R7", "reports"), ("R8", "qc"), ("R9", "reads")]
    assert rows(jobs.batch_outcome(spark, root)) == [("completed", 3), ("failed", 5), ("skipped", 1)]
    assert [r[0] for r in rows(jobs.pending_runs(spark, root), "run_id")] == ["R2", "R3", "R4", "R5", "R6", "R7", "R8", "R9"]


def test_read_groups_and_mates(spark, root):
    assert rows(jobs.read_group_tags(spark, root)) == [(r, s, f"@RG\tID:{r}\tSM:{s}\tPL:ILLUMINA") for r, s in (("R4", "S4"), ("R6", "S6"), ("R9", "S9"))]
    assert rows(jobs.read_group_consistency(spark, root)) == [("R2", "S2", "S2", True), ("R8", "S8", "S1", False)]
    assert rows(jobs.mate_file_consistency(spark, root)) == [("R4", True, 1, 1, 1, 0, 0), ("R6", True, 0, 1, 0, 0, 1), ("R9", True, 2, 1, 1, 1, 0)]


def test_records_reports_and_archives(spark, root):
    assert rows(jobs.orphan_metric_records(spark, root)) == [("X9", 1, False, 7.0)]
    assert rows(jobs.qc_module_overview(spark, root)) == [("basic", 1, 2, 1, 0, 1, 0), ("other", 1, 1, 0, 1, 0, 0)]
    assert rows(jobs.report_alignment_agreement(spark, root)) == [("R2", 2, 2, 2, 2, 2, 2, 0, 0, 1, 0, False)]


def test_seeds_are_stored_once_per_genome(spark, root, monkeypatch):
    assert rows(jobs.repeat_seeds(spark, root)) == [("AC" * 8, 13), ("CA" * 8, 12)]
    want = [("chr1", k + 1, GENOME[k : k + 16]) for k in range(385)]
    assert rows(jobs.seed_index(spark, root)) == want
    monkeypatch.setattr(mapping, "kmer_hits", None)
    assert rows(jobs.seed_index(spark, root)) == want


COUNTS = ("sample_id", "sample_name", "total_reads", "mapped_reads", "properly_paired_reads", "duplicate_reads", "singletons", "mapping_rate")
OTHERS = ("average_read_length", "insert_size_mean", "idxstats_total_mapped", "idxstats_ref_with_mapped", "fastqc_pass", "fastqc_warn", "fastqc_fail")
ALIGNED = ("R2", "S2", 2, 2, 2, 0, 0, 1.0, 50.0, 250.0, 2, 1, 1, 1, 0)
REPORTED = ("R3", "S3", 10, 8, 6, 2, 1, 0.8, None, None, 0, 0, 0, 0, 1)
# one read per mate has one base at each place, so the bases are out of balance
MAPPED = ("R4", "S4", 2, 2, 2, 0, 0, 1.0, 50.0, 250.0, 2, 1, 5, 0, 1)


def test_metrics_of_each_source(spark, root):
    assert rows(jobs.metrics_from_alignments(spark, root), *COUNTS, *OTHERS) == [ALIGNED]
    assert rows(jobs.metrics_from_reports(spark, root).where("sample_id = 'R3'"), *COUNTS, *OTHERS) == [REPORTED]
    assert rows(jobs.metrics_from_reads(spark, root), *COUNTS, *OTHERS) == [MAPPED]
    assert rows(jobs.run_stats_store(spark, root).where("run_id = 'R2'"), "total", "mapped", "average_read_length", "total_mapped") == [(2, 2, 50.0, 2)]
    assert rows(jobs.new_run_alignments(spark, root).where("run_id = 'R4'"), "read_id", "mate", "flag", "pos", "tlen", "read_group") == [
        ("R4.1", 1, 99, 11, 250, "@RG\tID:R4\tSM:S4\tPL:ILLUMINA"), ("R4.1", 2, 147, 211, -250, "@RG\tID:R4\tSM:S4\tPL:ILLUMINA"),
    ]


def test_a_stopped_batch_goes_on(spark, root, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    out, inputs = BatchFolders(work_path(spark, "stopped")), Inputs(spark, root)
    with monkeypatch.context() as m:
        m.setattr(read_qc, "read_qc_modules", stop)  # the first step after the mapping
        with pytest.raises(RuntimeError, match="stopped"):
            run_batch(spark, inputs, out, now=1.0)
    committed = stores.record_files(spark, inputs.metric_records, out.records)
    assert [r[0] for r in rows(committed, "path")] == [f"metrics/samples/{r}.json" for r in ("R1", "R2", "R3", "X9")]
    with monkeypatch.context() as m:
        m.setattr(mapping, "map_spots", stop)
        outcome = dict(rows(run_batch(spark, inputs, out, now=2.0)))
    assert outcome == {"R1": "skipped", "R2": "skipped", "R3": "skipped", "R4": "completed"} | dict.fromkeys(["R5", "R6", "R7", "R8", "R9"], "failed")
    summary = stores.read_summary(spark, out.summary_parquet).where("sample_id in ('R2', 'R3', 'R4')")
    assert summary.select(*COUNTS, *OTHERS).orderBy("sample_id").collect() == [ALIGNED, REPORTED, MAPPED]


def test_batch_from_files(spark, tmp_path):
    for folder in ("fastq", "sam", "reports", "fastqc", "metrics/samples"):
        (tmp_path / "in" / folder).mkdir(parents=True)
    files = {
        "in/fastq/R1_1.fastq.gz": [r[2] for r in read_lines("R1", [1], 1)],
        "in/fastq/R1_2.fastq": [r[2] for r in read_lines("R1", [1], 2)],
        "in/sam/R2.sam": [r[2] for r in sam_lines("R2", "S2")],
        "in/metrics/samples/R3.json": ['{"sample_id": "R3", "timestamp": 7.0}'],
        "in/runs.tsv": ["Run\tSample", "R1\tone", "R2\ttwo", "R3\tthree"],
        "in/genome.fa": [">chr1", GENOME],
    }
    for name, lines in files.items():
        data = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    (tmp_path / "in/fastqc/R2_1_fastqc.zip").write_bytes(b"broken")  # not looked at in a batch without QC
    out = BatchFolders(str(tmp_path / "out"))
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    inputs = FileInputs(spark, str(tmp_path / "in"))
    outcome = run_batch(spark, inputs, out, now=1.0, sample_column=1, with_qc=False, with_summary=False)
    assert rows(outcome) == [("R1", "completed"), ("R2", "completed"), ("R3", "skipped")]
    left = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
    assert [name for name in left if not name.startswith("rdd-")] == []
    assert not os.path.exists(out.summary_parquet)
    summary = records.summary_rows(stores.record_files(spark, inputs.metric_records, out.records))
    assert rows(summary.where("sample_id != 'R3'"), "sample_id", "sample_name", "total_reads", "mapped_reads", "fastqc_pass", "fastqc_fail") == [("R1", "one", 2, 2, 0, 0), ("R2", "two", 2, 2, 0, 0)]


def test_copies_of_pairs(spark):
    placed, reads = [], []
    # two copies with their mates swapped, a pair with another end, and one with an unplaced mate
    for spot, ends, quality in [("a", [(5, "+"), (90, "-")], "I"), ("b", [(90, "-"), (5, "+")], "J"), ("c", [(5, "+"), (91, "-")], "I"), ("d", [(5, "+"), (None, None)], "I")]:
        for mate, (pos, strand) in enumerate(ends, 1):
            placed.append(("r", spot, mate, "chr1" if pos else None, pos, strand, 10))
            reads.append(("r", spot, mate, quality * 10))
    marked = duplicates.mark_duplicates(
        spark.createDataFrame(placed, "run_id string, read_id string, mate int, contig string, pos long, strand string, read_len int"),
        spark.createDataFrame(reads, "run_id string, read_id string, mate int, qual string"),
    )
    assert rows(marked) == [("r", "a", 2, "b", True), ("r", "b", 2, "b", False), ("r", "c", 1, "c", False)]
    assert rows(duplicates.duplicate_rates(marked)) == [("r", 6, 2, 1 / 3)]


def test_replicates_are_merged(spark):
    names = ["sample_id", "sample_name", "total_reads", "mapped_reads", "average_read_length", "timestamp"]
    given = [("b", "S", 10, 5, 100.0, 1.0), ("a", "S", 30, None, 60.0, 1.0), ("a", "S", 99, 9, 1.0, None), ("c", "UNKNOWN", 0, 0, 50.0, 1.0), ("d", "UNKNOWN", 4, 4, None, 1.0), ("e", None, 1, 1, 7.0, 1.0)]
    summary = spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in schemas.METRIC_NAMES) for r in given], schemas.METRICS)
    merged = metrics.merge_replicates(summary).select("first_run_id", "sample_name", "runs", "total_reads", "mapped_reads", "mapping_rate", "average_read_length")
    assert [tuple(r) for r in merged.orderBy("first_run_id").collect()] == [
        ("a", "S", 2, 40, 5, 0.125, 70.0), ("c", "UNKNOWN", 1, 0, 0, 0.0, None), ("d", "UNKNOWN", 1, 4, 4, 1.0, None), ("e", None, 1, 1, 1, 1.0, 7.0),
    ]
