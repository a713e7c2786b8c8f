"""Inputs at the edge of what the jobs accept; all of them are made up for the test."""

import gzip
import io
import os
import random
import zipfile

import pytest

from brute_force import best_placement, parse_genome, revcomp
from helixbatch.operators import mapping, metrics
from helixbatch.plans import jobs
from helixbatch.plans.batch import BatchFolders, run_batch
from helixbatch.plans.tables import Inputs
from helixbatch.functions.text import drop_one_cr
from helixbatch.session import work_path
from helixbatch.sources import fastq, files, genome, qc_archives


def test_long_reads_are_mapped(spark):
    rng = random.Random(3)
    bases = "".join(rng.choice("ACGT") for _ in range(9000))
    lines = [(1, ">chr1"), *((k // 60 + 2, bases[k : k + 60]) for k in range(0, 9000, 60))]
    reads = []
    for k, n in enumerate([1001, 1002, 2500, 5000]):
        seq = bases[700 + k : 700 + k + n]
        seq = seq[:500] + ("A" if seq[500] != "A" else "C") + seq[501:]
        reads.append(("r", str(k), 1, revcomp(seq) if k % 2 else seq, "I" * n))
    g = spark.createDataFrame(lines, "line_no bigint, line string")
    chunks = genome.genome_chunks(g)
    placed = mapping.map_reads(
        spark.createDataFrame(reads, "run_id string, read_id string, mate int, seq string, qual string"),
        mapping.kmer_index(chunks), mapping.mapping_windows(chunks, genome.contig_headers(g)), genome.contig_headers(g),
    )
    got = {r.read_id: (r.contig, r.pos, r.strand, r.nm, r.mapq) for r in placed.collect()}
    contigs = parse_genome(lines)
    assert got == {r[1]: best_placement(r[3], contigs) for r in reads}
    assert got["3"] == ("chr1", 704, "-", 1, 60)


@pytest.mark.parametrize("runs", [3, 30])
def test_one_extreme_run_among_equals(spark, runs):
    rates = ["mapping_rate", "properly_paired_rate", "duplicate_rate", "singleton_rate", "insert_size_mean", "average_read_length"]
    rows = [(f"r{k}", None if k == 1 else 1.0, 0.5, 0.5, 0.95 if k == 1 else 0.0, 0.0, 300.0, 100.0) for k in range(runs)]
    summary = spark.createDataFrame(rows, "sample_id string, timestamp double, " + ", ".join(f"{r} double" for r in rates))
    assert [(r.sample_id, r.metric, r.score) for r in metrics.outliers(summary).collect()] == [("r1", "duplicate_rate", float("inf"))]


def test_one_carriage_return_goes(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",)], "x string").select(drop_one_cr("x").alias("x")).collect()
    assert [r.x for r in rows] == ["a\r", "a", "a\r\n"]


def test_gzipped_reads(spark, tmp_path):
    (tmp_path / "fastq").mkdir()
    (tmp_path / "runs.tsv").write_text("Run\n")
    with gzip.open(tmp_path / "fastq/R1_1.fastq.gz", "wt") as f:
        f.write("@R1.1 1 length=4\nACGT\n+\nIIII\n")
    assert [(r.run_id, r.mate, r.seq) for r in fastq.fastq_reads(files.FileInputs(spark, str(tmp_path)).fastq_lines).collect()] == [("R1", 1, "ACGT")]


def test_zip_of_an_unknown_version(spark):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("summary.txt", "PASS\ta\tb")
    data = bytearray(out.getvalue())
    data[data.index(b"PK\x01\x02") + 6] = 99
    rows = spark.createDataFrame([("fastqc/R1_1_fastqc.zip", None, len(data), data)], "path string, modification_time timestamp, length long, content binary")
    assert qc_archives.qc_archive_errors(rows).count() == 1


def test_batch_without_alignments(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "sam_lines.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(f"{sf0001}/sam_lines.parquet").limit(0).write.parquet(str(tmp_path / "sam_lines.parquet"))
    outcome = run_batch(spark, Inputs(spark, str(tmp_path)), BatchFolders(work_path(spark, "no-alignments")), now=1.0)
    assert {r.outcome for r in outcome.select("outcome").distinct().collect()} >= {"completed", "skipped"}


def test_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/metric_records.parquet").repartition(3).write.parquet(str(tmp_path / "metric_records.parquet"))
    assert sorted(jobs.incremental_summary_stream(spark, str(tmp_path)).collect()) == sorted(jobs.incremental_summary_stream(spark, sf0001).collect())
    spark.read.parquet(f"{sf0001}/metric_records.parquet").limit(0).write.parquet(str(tmp_path / "none/metric_records.parquet"))
    assert jobs.incremental_summary_stream(spark, str(tmp_path / "none")).count() == 0


def test_summary_is_printed_whole(spark, sf0001, capfd):
    jobs.summary_compile(spark, sf0001)
    assert "sample_id" in capfd.readouterr().out


def test_genome_of_many_scaffolds_over_several_blocks(spark):
    rng = random.Random(2)
    lines, at = [(3, "no contig yet")], 10
    for i in range(300):
        lines.append((at, f">s{i} made up"))
        for _ in range(rng.randrange(5)):
            at += rng.choice([1, 1, 700, 70_000])
            lines.append((at, rng.choice(["", "acgt" * rng.randrange(1, 200), "GGN "])))
        at += 1
    table = spark.createDataFrame(lines, "line_no long, line string")
    expected = {name: text for name, text in parse_genome(lines)}
    chunks = {}
    for contig, start, seq in sorted(map(tuple, genome.genome_chunks(table, 100).collect())):
        assert start == len(chunks.get(contig, "")) + 1
        chunks[contig] = chunks.get(contig, "") + seq
    assert chunks == {name: text for name, text in expected.items() if text}
    assert [(r.contig, r.length) for r in genome.contig_lengths(table).orderBy("ordinal").collect()] == [(n, len(t)) for n, t in expected.items()]
