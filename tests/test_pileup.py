"""Pile-ups, depth anomalies and trimmed reads against plain versions; the small reads and genomes are made up for the test."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from brute_force import best_placement, parse_fastq, parse_genome
from helixbatch.operators import pileup
from helixbatch.operators.trimming import kept_lengths
from helixbatch.plans import jobs


def sam_records(root):
    """(run, fields, line) of every readable record line."""
    for r in pd.read_parquet(os.path.join(root, "sam_lines.parquet")).itertuples():
        f = r.line.split("\t")
        if r.line.startswith("@") or len(f) < 11 or not all(re.fullmatch("[0-9]+", f[k]) for k in (1, 3, 4, 7)) or int(f[1]) > 4095 or not re.fullmatch("[+-]?[0-9]+", f[8]):
            continue
        yield r.file_name.removesuffix(".sam"), f, r.line


def genome_of(root):
    lines = pd.read_parquet(os.path.join(root, "genome_lines.parquet"))
    return parse_genome(list(lines[["line_no", "line"]].itertuples(index=False, name=None)))


def plain_variants(root):
    genome, seen, runs = dict(genome_of(root)), defaultdict(Counter), defaultdict(set)
    for run, f, _ in {(run, tuple(f), line) for run, f, line in sam_records(root)}:
        contig, pos, cigar, seq = f[2], int(f[3]), f[5], f[9].upper()
        steps = re.findall("([0-9]+)([MIDNSHP=X])", cigar)
        if int(f[1]) & 3844 or int(f[4]) < 20 or seq == "*" or not pos or "".join(a + b for a, b in steps) != cigar or contig not in genome:
            continue
        if sum(int(n) for n, s in steps if s in "MIS=X") != len(seq):
            continue
        read, at = 0, pos
        for n, step in ((int(n), s) for n, s in steps):
            for k in range(n) if step in "M=X" else ():
                if at + k <= len(genome[contig]) and seq[read + k] in "ACGT" and genome[contig][at + k - 1] in "ACGT":
                    seen[contig, at + k][seq[read + k]] += 1
                    runs[contig, at + k, seq[read + k]].add(run)
            read += n if step in "MIS=X" else 0
            at += n if step in "MDN=X" else 0
    out = set()
    for (contig, pos), bases in seen.items():
        ref, depth = genome[contig][pos - 1], sum(bases.values())
        out |= {(contig, pos, ref, alt, depth, n, len(runs[contig, pos, alt])) for alt, n in bases.items() if alt != ref and n >= 2 and n / depth >= 0.2}
    return out


def test_variant_sites_match_plain_pile_up(spark, sf001):
    expected = plain_variants(sf001)
    assert expected
    assert {tuple(r) for r in jobs.variant_sites(spark, sf001).collect()} == expected


def write_tables(spark, folder, sam, genome):
    spark.createDataFrame(sam, "file_name string, line_no long, line string").write.parquet(f"{folder}/sam_lines.parquet")
    spark.createDataFrame(genome, "line_no long, line string").write.parquet(f"{folder}/genome_lines.parquet")


def test_odd_cigars(spark, tmp_path):
    rng = random.Random(3)
    chromosome = "".join(rng.choice("ACGTN") for _ in range(2100))
    genome = [(1, ">c1"), *((k + 2, chromosome[60 * k : 60 * k + 60].lower()) for k in range(35)), (50, ">empty")]
    lines = []
    cigars = ["10M", "4M1I5M", "3S7M", "4M3D6M", "4M900N6M", "2H10M", "5=1X4=", "4M2P6M", "*", "M10", "9M", "10M5", "0M10M", "", "10m"]
    for k in range(1500):
        contig, pos = rng.choice(["c1", "c1", "c1", "c9"]), rng.choice([1, 995, 1000, 1001, 2089, 2095, 2100, 2101, 5000])
        lines.append((f"r{k % 5}.sam", k, "\t".join([f"q{k % 400}", rng.choice(["0", "16", "0", "1024", "99"]), contig, str(pos), rng.choice(["60", "19", "20"]), rng.choice(cigars), "*", "0", "0", "".join(rng.choice("ACGTN") for _ in range(10)).replace("N", rng.choice("Nna")), "*"])))
    lines += [(f, n + 5000, line) for f, n, line in lines[:300]]
    write_tables(spark, tmp_path, lines, genome)
    assert {tuple(r) for r in jobs.variant_sites(spark, str(tmp_path)).collect()} == plain_variants(str(tmp_path))


def test_pile_up_memory_is_bounded():
    reads = pa.RecordBatch.from_pydict({"seq": ["A" * 100_000] * 20 + [None] * 3000, "n": list(range(3020))})
    parts = list(pileup.in_slices(iter([reads])))
    assert [n for part in parts for n in part.column("n").to_pylist()] == list(range(3020))
    assert max(sum(len(s or "-" * pileup.USUAL_LENGTH) for s in part.column("seq").to_pylist()) for part in parts) <= pileup.SLICE_BASES + 100_000

    codes, counts = np.arange(5000).astype("<u2").tobytes(), np.ones(5000, "<u4").tobytes()
    rows = [("c", 0, None, b"A" * 1000, None, 0), *(("c", 0, f"r{i:04}", codes, counts, 1) for i in range(1000))]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["contig", "chunk", "run_id", "codes", "counts", "part"])
    tracemalloc.start()
    runs = sum(run is not None and int(seen.sum()) == 5000 for _, _, run, seen in pileup.chunk_runs(iter([batch])))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert runs == 1000
    assert peak < batch.nbytes / 4


def plain_anomalies(root):
    genome, cells = dict(genome_of(root)), defaultdict(set)
    for run, f, _ in sam_records(root):
        if not int(f[1]) & 3844 and 1 <= int(f[3]) <= len(genome.get(f[2], "")):
            cells[run, f[2], (int(f[3]) - 1) // 1000 * 1000 + 1].add(f[0])
    totals, windows = Counter(), Counter()
    for (run, *window), reads in cells.items():
        totals[run] += len(reads)
        windows[tuple(window)] += len(reads)
    out = {}
    for run in totals:
        for contig, seq in genome.items():
            for start in range(1, len(seq) + 1, 1000):
                n, others = len(cells.get((run, contig, start), ())), sum(totals.values()) - totals[run]
                if others:
                    expected = totals[run] * (windows[contig, start] - n) / others
                    score = math.sqrt(n) + math.sqrt(n + 1) - math.sqrt(4 * expected + 1)
                    if abs(score) > 3:
                        out[run, contig, start] = (n, expected, score)
    return out


def test_depth_anomalies_match_plain_version(spark, sf001, tmp_path):
    rng = random.Random(8)
    genome = [(1, ">c1"), *((k + 2, "ACGTA" * 12) for k in range(90)), (99, ">c2"), (100, "ACGT" * 20)]
    lines = []
    for k in range(4000):  # one run lacks the second window, another has most of the third
        run, pos = rng.randrange(4), rng.randrange(1, 5600)
        pos = pos if run != 1 or not 1000 < pos <= 2000 else 9999
        pos = pos if run != 2 or rng.random() < 0.7 else rng.randrange(2001, 3001)
        lines.append((f"r{run}.sam", k, "\t".join([f"q{k % 3000}", "0", rng.choice(["c1"] * 9 + ["c2"]), str(pos), "60", "5M", "*", "0", "0", "ACGTA", "*"])))
    write_tables(spark, tmp_path, lines, genome)
    for root in (sf001, str(tmp_path)):
        expected = plain_anomalies(root)
        got = {(r.run_id, r.contig, r.start): (r.reads, r.expected, r.score) for r in jobs.region_depth_anomalies(spark, root).collect()}
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert any(n == 0 for n, _, _ in got.values()) and any(score > 3 for _, _, score in got.values())


def plain_kept(qualities):
    sums = [sum(53 - ord(c) for c in qualities[len(qualities) - n :]) for n in range(len(qualities) + 1)]
    return len(qualities) - sums.index(max(sums))


def test_kept_lengths():
    rng = random.Random(1)
    qualities = ["", "I", "#", "55555", "5555#", "#5555", "I" * 30 + "#" * 9 + "I#", *("".join(rng.choices("#-58FI", k=rng.randrange(40))) for _ in range(500))]
    assert kept_lengths(pd.Series(qualities)).tolist() == [plain_kept(q) for q in qualities]


def test_quality_aware_mapping_matches_brute_force(spark, sf0001):
    genome, lines = genome_of(sf0001), pd.read_parquet(os.path.join(sf0001, "fastq_lines.parquet"))
    reads = parse_fastq(list(lines[["file_name", "line_no", "line"]].itertuples(index=False, name=None)))
    mates = {f for f in lines["file_name"]}
    expected = {}
    for r in reads:
        if {f"{r['run_id']}_1.fastq", f"{r['run_id']}_2.fastq"} <= mates:
            kept = plain_kept(r["qual"])
            expected[r["run_id"], r["read_id"], r["mate"]] = (kept, *(best_placement(r["seq"][:kept], genome) or (None, None, None, None, 0)))
    got = {(r.run_id, r.read_id, r.mate): tuple(r)[3:] for r in jobs.quality_aware_mapping(spark, sf0001).collect()}
    assert got == expected and any(v[0] == 0 for v in got.values())
