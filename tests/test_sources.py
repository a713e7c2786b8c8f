"""Readers of the raw inputs: hand-computed cases and whole-table checks."""

import io
import os
import tempfile
import zipfile

import pandas as pd

from brute_force import parse_fastq, parse_genome
from helixbatch.operators import reports
from helixbatch.sources import fastq, genome, lines, manifest, qc_archives, records

T = "\t"


def _lines(spark, rows, name="x"):
    return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(rows)], "file_name string, line_no bigint, line string")


def test_manifest_hand_cases(spark):
    rows = [
        "Run\tx\tSample",
        "SRR1\tx\tleaf",
        " SRR2 \tx\t root ",
        "SRR3\tx",
        "SRR3b\tx\t ",
        "",
        "\tx\tleaf",
        "Run \tx\ty",
        '"SRR4\tx\tleaf',
        "SRR5\tx\t　padded　\r",
        "Run\tx\tSample",
    ]
    df = spark.createDataFrame([(i + 1, r) for i, r in enumerate(rows)], "line_no bigint, line string")
    got = [(r.run_id, r.sample_name) for r in manifest.manifest_runs(df, sample_col=2).orderBy("line_no").collect()]
    assert got == [
        ("SRR1", "leaf"),
        ("SRR2", "root"),
        ("SRR3", "UNKNOWN"),
        ("SRR3b", "UNKNOWN"),
        ("Run", "y"),
        ('"SRR4', "leaf"),
        ("SRR5", "padded"),
    ]


def test_first_runs_limits_before_keeping_first_per_accession(spark):
    rows = [f"A{i % 3}\tx\ts{i}" for i in range(10)]
    df = spark.createDataFrame([(i * 2 + 1, r) for i, r in enumerate(rows)], "line_no bigint, line string")
    runs = manifest.manifest_runs(df, sample_col=2)
    got = sorted((r.run_id, r.line_no, r.sample_name) for r in manifest.first_runs(runs, 2).collect())
    assert got == [("A0", 1, "s0"), ("A1", 3, "s1")]
    assert manifest.first_runs(runs, 0).count() == 3


def test_rank_in_file_with_gaps_across_blocks(spark):
    nos = [1, 2, 5, 70000, 70001, 140000, 140002, 200000]
    df = spark.createDataFrame([("f", n, str(n)) for n in nos] + [("g", 3, "a")], "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): r.rank for r in lines.rank_in_file(df).collect()}
    assert [got[("f", n)] for n in nos] == list(range(len(nos)))
    assert got[("g", 3)] == 0


def test_fastq_record_checks(spark):
    rows = [
        "@R.1 1 length=4", "ACGT", "+", "@III",  # quality line may start with '@'
        "@R.2 2", "acgn\r", "+R.2 2", "IIII\r",
        "R.3", "ACGT", "+", "IIII",
        "@R.4", "ACGT", "-", "IIII",
        "@R.5", "ACGT", "+", "III",
        "@R.6", "", "+", "",
        "@R.7", "AC",
    ]
    df = _lines(spark, rows, "R_1.fastq")
    reads = {r.read_id: r for r in fastq.fastq_reads(df).collect()}
    assert sorted(reads) == ["R.1", "R.2", "R.6"]
    assert reads["R.2"].seq == "ACGN" and reads["R.2"].qual == "IIII" and reads["R.1"].qual == "@III"
    assert reads["R.6"].seq == ""
    errs = {r.record_no: r.error for r in fastq.fastq_record_errors(df).collect()}
    assert sorted(errs) == [3, 4, 5, 7]
    assert "incomplete" in errs[7]


def test_fastq_reads_match_plain_parser_on_whole_table(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "fastq_lines.parquet"))
    want = parse_fastq(list(raw[["file_name", "line_no", "line"]].itertuples(index=False, name=None)))
    df = spark.read.parquet(os.path.join(sf001, "fastq_lines.parquet"))
    got = sorted(tuple(r) for r in fastq.fastq_reads(df).collect())
    assert got == sorted((w["run_id"], w["read_id"], w["mate"], w["seq"], w["qual"]) for w in want)


def test_genome_chunks_reassemble_contigs(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "genome_lines.parquet"))
    want = parse_genome(list(raw[["line_no", "line"]].itertuples(index=False, name=None)))
    df = spark.read.parquet(os.path.join(sf001, "genome_lines.parquet"))
    chunks = genome.genome_chunks(df, chunk=1000).collect()
    by_contig: dict[str, list] = {}
    for c in chunks:
        by_contig.setdefault(c.contig, []).append((c.start, c.seq))
    assert {k: "".join(s for _, s in sorted(v)) for k, v in by_contig.items()} == {k: v for k, v in want if v}
    assert all(len(s) == 1000 for v in by_contig.values() for _, s in sorted(v)[:-1])
    cat = {r.contig: (r.ordinal, r.length) for r in genome.contig_lengths(df).collect()}
    assert cat == {name: (i + 1, len(seq)) for i, (name, seq) in enumerate(want)}


def test_genome_with_blank_lines_and_masking(spark):
    rows = [">c1 desc", "acgt", "", "NNAC", " >c2\t", ">c3", "GG", "  ", "tt "]
    df = spark.createDataFrame([(i + 1, r) for i, r in enumerate(rows)], "line_no bigint, line string")
    got = {(r.contig, r.start): r.seq for r in genome.genome_chunks(df, chunk=3).collect()}
    assert got == {("c1", 1): "ACG", ("c1", 4): "TNN", ("c1", 7): "AC", ("c3", 1): "GGT", ("c3", 4): "T"}
    cat = {r.contig: (r.ordinal, r.length) for r in genome.contig_lengths(df).collect()}
    assert cat == {"c1": (1, 8), "c2": (2, 0), "c3": (3, 4)}


def test_text_files_read_as_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    content = {f"r{i}.txt": [f"line {i}-{j}" for j in range(2000 + i)] for i in range(3)}
    for name, rows in content.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = lines.read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    back = {}
    for r in got:
        back.setdefault(r.file_name, {})[r.line_no] = r.line
    assert {k: [v[n] for n in sorted(v)] for k, v in back.items()} == content
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in back.values())


FLAGSTAT = [
    "200 + 7 in total (QC-passed reads + QC-failed reads)",
    "12 + 0 duplicates",
    "10 + 0 primary duplicates",
    "180 + 3 mapped (90.00% : 42.86%)",
    "170 + 3 primary mapped (89.47% : 42.86%)",
    "150 + 0 properly paired (78.95% : 0.00%)",
    "166 + 0 with itself and mate mapped",
    "4 + 0 singletons (2.11% : 0.00%)",
    "2 + 0 with mate mapped to a different chr (mapQ>=5)",
]


def test_flag_report_rules(spark):
    rows = [("A.flagstat.txt", i + 1, line) for i, line in enumerate(FLAGSTAT)]
    old = [l for l in FLAGSTAT if "primary" not in l]
    rows += [("B.flagstat.txt", i + 1, line) for i, line in enumerate(old)]
    rows += [("C.flagstat.txt", 1, "NA + 0 in total"), ("C.flagstat.txt", 2, "3 + 0 mapped (1%)")]
    rows += [("D.flagstat.txt", 1, "nothing to count")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.run_id: tuple(r)[1:] for r in reports.flagstat_counts(df).collect()}
    assert got == {"A": (200, 170, 150, 4, 10), "B": (200, 180, 150, 4, 12), "D": (0, 0, 0, 0, 0)}
    assert [r.run_id for r in reports.flag_report_failures(df).collect()] == ["C"]


def test_stats_report_values(spark):
    rows = [
        "# comment", "SN\taverage length:\t150", "SN\tinsert size average:\t310.5", "SN\tinsert size average:\tn/a",
        "SN\tinsert size standard deviation:\t40.1\t# note", "SN\tinsert size standard deviation:\t1.503e+02",
        "SN\tinsert size standard deviation:\t1d",
    ]
    df = _lines(spark, rows, "A.samtools_stats.txt")
    r = reports.stats_report_values(df).collect()[0]
    assert (r.average_read_length, r.insert_size_mean, r.insert_size_sd) == (150.0, 310.5, 150.3)
    one = _lines(spark, ["SN\tinsert size standard deviation:\t40.1\t# note"], "B.samtools_stats.txt")
    assert reports.stats_report_values(one).collect()[0].insert_size_sd is None


def test_contig_report_rollup(spark):
    rows = ["chr1\t1000\t120\t2", "chr2\t800\t0\t0", "chr3\t500\t60\t1", "chr4\t500\tx\t0", "chr5\t9\t9", "*\t0\t0\t17"]
    r = reports.idxstats_rollup(_lines(spark, rows, "A.idxstats.txt")).collect()[0]
    assert (r.total_mapped, r.contigs_with_mapped) == (180, 2)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_qc_archives(spark):
    import datetime

    now = datetime.datetime(2026, 1, 5)
    summary = "PASS\tBasic\tf\nPASS\tQual\tf\r\nWARN\tGC\tf\n\nFAIL\tN\tf\npass\tDup\tf\n"
    arch = [
        ("fastqc/A_1_fastqc.zip", _zip({"A_1_fastqc/summary.txt": summary, "A_1_fastqc/data.txt": "x"})),
        ("fastqc/A_2_fastqc.zip", _zip({"summary.txt": "FAIL\tBasic\tf\n"})),
        ("fastqc/B_1_fastqc.zip", _zip({"B_1_fastqc/data.txt": "x"})),
        ("fastqc/C_1_fastqc.zip", b"not a zip at all"),
        ("fastqc/D_1_fastqc.zip", _zip({"summary.txt": ""})),
    ]
    df = spark.createDataFrame([(p, now, len(c), c) for p, c in arch], "path string, modification_time timestamp, length bigint, content binary")
    tally = {r.run_id: (r["pass"], r.warn, r.fail) for r in qc_archives.qc_tally(df).collect()}
    assert tally == {"A": (2, 1, 1), "D": (0, 0, 0)}
    errs = {r.path for r in qc_archives.qc_archive_errors(df).collect()}
    assert errs == {"fastqc/B_1_fastqc.zip", "fastqc/C_1_fastqc.zip"}
    verdicts = qc_archives.qc_archive_verdicts(df).where("run_id = 'A' and mate = 1").collect()
    assert sorted((v.module, v.status) for v in verdicts) == [("Basic", "PASS"), ("Dup", "pass"), ("GC", "WARN"), ("N", "FAIL"), ("Qual", "PASS")]


def test_record_parsing(spark):
    import datetime

    now = datetime.datetime(2026, 1, 5)
    good = '{\n  "sample_id": "A",\n  "sample_name": "s",\n  "total_reads": 10,\n  "mapping_rate": 0,\n  "insert_size_mean": null\n}'
    rows = [
        ("metrics/samples/A.json", good),
        ("metrics/samples/B.json", '{"sample_id": "B", "total_reads": 5, "timestamp": 1.5}'),
        ("metrics/samples/C.json", ""),
        ("metrics/samples/D.json", '{"sample_id": "D", "total_'),
        ("metrics/samples/E.json", '{"sample_name": "x"}'),
        ("metrics/samples/F.json", '{"sample_id": "F"} {"sample_id": "G"}'),
        ("metrics/samples/H.json", '{"sample_id": null}'),
        ("metrics/samples/A.json.tmp.123", good),
        ("metrics/samples/A (copy).json", good),
    ]
    df = spark.createDataFrame([(p, now, t) for p, t in rows], "path string, modification_time timestamp, text string")
    summary = records.summary_rows(df).collect()
    assert sorted(r.sample_id for r in summary) == ["A", "A", "B"]
    a = [r for r in summary if r.sample_id == "A"][0]
    assert (a.total_reads, a.mapping_rate, a.insert_size_mean, a.timestamp) == (10, 0.0, None, None)
    errs = {r.path for r in records.record_errors(df).collect()}
    assert errs == {f"metrics/samples/{x}.json" for x in "CDEFH"}
    assert sorted(r.run_id for r in records.done_runs(df).collect()) == ["A", "A (copy)", "B", "C", "D", "E", "F", "H"]


def test_file_readers_round_trip(spark, sf0001):
    """Tables written out as files and read back give the same jobs' results."""
    from helixbatch.sources.files import FileInputs

    root = tempfile.mkdtemp(prefix="files-")
    with open(os.path.join(root, "runs.tsv"), "w") as fh:
        fh.write("Run\n")
    inputs = FileInputs(spark, root)
    raw = pd.read_parquet(os.path.join(sf0001, "fastq_lines.parquet"))
    os.makedirs(os.path.join(root, "fastq"))
    for name, grp in raw.groupby("file_name"):
        with open(os.path.join(root, "fastq", name), "w", newline="") as fh:
            fh.write("\n".join(grp.sort_values("line_no").line) + "\n")
    got = sorted(tuple(r) for r in fastq.fastq_reads(inputs.fastq_lines).collect())
    want = sorted(tuple(r) for r in fastq.fastq_reads(spark.read.parquet(os.path.join(sf0001, "fastq_lines.parquet"))).collect())
    assert got == want

    qc = pd.read_parquet(os.path.join(sf0001, "qc_archives.parquet"))
    for p, content in zip(qc.path, qc.content):
        os.makedirs(os.path.join(root, os.path.dirname(p)), exist_ok=True)
        with open(os.path.join(root, p), "wb") as fh:
            fh.write(content)
    got = sorted(tuple(r) for r in qc_archives.qc_tally(inputs.qc_archives).collect())
    want = sorted(tuple(r) for r in qc_archives.qc_tally(spark.read.parquet(os.path.join(sf0001, "qc_archives.parquet"))).collect())
    assert got == want


def test_fastq_records_across_block_edges(spark):
    """Records whose lines fall in different line-number blocks, with gaps, and a short last record."""
    from brute_force import parse_fastq

    nos = [1, 2, 3, 65534, 65535, 65536, 65537, 65538, 140000, 140001, 140002, 140003, 200000, 262142, 262143, 262144, 262145, 300000]
    texts = []
    for i in range(len(nos)):
        k = i % 4
        texts.append([f"@S.{i // 4} x", "ACGTN"[: 1 + i % 5] * 3, "+", "I" * (3 * (1 + (i - 1) % 5))][k])
    rows = [("R_1.fastq", n, t) for n, t in zip(nos, texts)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    recs = {r.record_no: r for r in fastq.fastq_records(df).collect()}
    assert sorted(recs) == [1, 2, 3, 4, 5]
    assert [recs[i].n_lines for i in range(1, 6)] == [4, 4, 4, 4, 2]
    for i in range(1, 5):
        assert (recs[i].header, recs[i].bases, recs[i].plus, recs[i].quals) == tuple(texts[4 * (i - 1) : 4 * i])
    got = sorted(tuple(r) for r in fastq.fastq_reads(df).collect())
    assert got == sorted((w["run_id"], w["read_id"], w["mate"], w["seq"], w["qual"]) for w in parse_fastq(rows))


def test_missing_manifest_is_an_error(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from helixbatch.plans.tables import table

    with pytest.raises(AnalysisException):
        manifest.manifest_runs(table(spark, tempfile.mkdtemp(prefix="empty-"), "manifest_lines")).collect()


def test_only_uneven_blocks_are_ranked_again(spark, monkeypatch):
    monkeypatch.setattr(fastq, "BLOCK_BITS", 3)
    # made-up reads: one file without gaps, one whose line numbers jump and whose last record is cut off
    lines = [("a_1.fastq", 4 * i + j + 1, x) for i in range(6) for j, x in enumerate((f"@a.{i} x", "ACGT\r", "+", "IIII\r"))]
    lines += [("a_2.fastq", 3 * n, x) for n, (_, _, x) in enumerate(lines[:-1])]
    table = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = fastq.fastq_records(table).collect()
    assert sorted((r.run_id, r.mate, r.record_no, r.n_lines) for r in rows) == [("a", m, i + 1, 3 if (m, i) == (2, 5) else 4) for m in (1, 2) for i in range(6)]
    assert all((r.header, r.bases, r.quals) == (f"@a.{r.record_no - 1} x", "ACGT", "IIII") for r in rows if r.n_lines == 4)
    plan = fastq.fastq_records(table)._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join LeftSemi" in line and "strategy=broadcast" in line for line in plan.splitlines())
