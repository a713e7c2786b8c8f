"""Read mapping and mate pairing against an every-position brute force."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute_force import best_placement, parse_fastq, parse_genome, revcomp
from helixbatch.operators import duplicates, mapping
from helixbatch.plans import jobs
from helixbatch.sources import fastq, genome


def _map(spark, genome_lines, reads):
    g = spark.createDataFrame(genome_lines, "line_no bigint, line string")
    chunks = genome.genome_chunks(g)
    heads = genome.contig_headers(g)
    r = spark.createDataFrame(reads, "run_id string, read_id string, mate int, seq string, qual string")
    placed = mapping.map_reads(r, mapping.kmer_index(chunks), mapping.mapping_windows(chunks, heads), heads)
    return {(x.run_id, x.read_id, x.mate): x for x in placed.collect()}, placed


def _check(got, reads, contigs):
    for rd in reads:
        want = best_placement(rd["seq"], contigs)
        row = got[(rd["run_id"], rd["read_id"], rd["mate"])]
        if want is None:
            assert row.contig is None and row.pos is None and row.nm is None and row.mapq == 0, rd
        else:
            assert (row.contig, row.pos, row.strand, row.nm, row.mapq) == want, (rd, want, row)


def _random_genome(rng):
    """A made-up genome: two chromosomes and a short scaffold, with a repeated stretch and N gaps."""
    bases = "ACGT"
    chr1 = "".join(rng.choice(bases) for _ in range(5000))
    repeat = chr1[1000:1200]
    chr2 = "".join(rng.choice(bases) for _ in range(3000)) + repeat + "N" * 30 + "".join(rng.choice(bases) for _ in range(1500))
    scaffold = "".join(rng.choice(bases) for _ in range(300))
    lines = [">chr1 first", *[chr1[i : i + 60].lower() if i % 600 == 0 else chr1[i : i + 60] for i in range(0, len(chr1), 60)], ""]
    lines += [">chr2", *[chr2[i : i + 70] for i in range(0, len(chr2), 70)], ">scaffold_1 x", scaffold]
    return [(i + 1, line) for i, line in enumerate(lines)]


def _mutate(rng, s, n):
    s = list(s)
    for i in rng.sample(range(len(s)), n):
        s[i] = rng.choice([b for b in "ACGTN" if b != s[i]])
    return "".join(s)


def test_map_reads_matches_brute_force_on_made_up_genome(spark):
    rng = random.Random(7)
    lines = _random_genome(rng)
    contigs = parse_genome(lines)
    seqs = dict(contigs)
    reads = []
    n = 0
    for contig, L, mism, rc in [
        ("chr1", 100, 0, False), ("chr1", 100, 2, True), ("chr1", 150, 3, False), ("chr2", 75, 1, True),
        ("chr2", 20, 0, False), ("chr2", 23, 2, True), ("chr1", 30, 1, False), ("chr1", 47, 2, False),
        ("chr2", 60, 0, False), ("scaffold_1", 250, 1, False), ("chr1", 19, 0, False),
    ]:
        for _ in range(6):
            g = seqs[contig]
            p = rng.randrange(0, len(g) - L + 1)
            s = _mutate(rng, g[p : p + L], mism)
            reads.append(revcomp(s) if rc else s)
    g1 = seqs["chr1"]
    reads += [g1[1000:1150], g1[1050:1200], g1[-100:], g1[:80], "N" * 40, "", "ACGT" * 30]
    rows = []
    for s in reads:
        n += 1
        rows.append({"run_id": "R1", "read_id": f"R1.{n}", "mate": 1 + n % 2, "seq": s, "qual": "I" * len(s)})
    got, _ = _map(spark, lines, pd.DataFrame(rows))
    _check(got, rows, contigs)


def test_map_reads_matches_brute_force_on_smallest_tables(spark, sf0001):
    glines = pd.read_parquet(os.path.join(sf0001, "genome_lines.parquet"))
    flines = pd.read_parquet(os.path.join(sf0001, "fastq_lines.parquet"))
    contigs = parse_genome(list(glines.itertuples(index=False, name=None)))
    reads = parse_fastq(list(flines[["file_name", "line_no", "line"]].itertuples(index=False, name=None)))
    got, _ = _map(spark, list(glines[["line_no", "line"]].itertuples(index=False, name=None)), pd.DataFrame(reads))
    assert len(got) == len(reads)
    _check(got, reads, contigs)


def test_pair_flags_and_insert_size(spark):
    placed = spark.createDataFrame(
        [
            ("R", "a", 1, "chr1", 1, 100, "+", 0, 60, 50),
            ("R", "a", 2, "chr1", 1, 300, "-", 1, 60, 50),
            ("R", "b", 1, "chr1", 1, 300, "-", 0, 60, 50),
            ("R", "b", 2, None, None, None, None, None, 0, 50),
            ("R", "c", 1, "chr1", 1, 100, "+", 0, 60, 50),
            ("R", "c", 2, "chr2", 2, 100, "-", 0, 60, 50),
            ("R", "d", 1, "chr1", 1, 100, "+", 0, 60, 50),
            ("R", "d", 2, "chr1", 1, 2000, "-", 0, 60, 50),
            ("R", "e", 1, "chr1", 1, 500, "+", 0, 60, 50),
            ("R", "e", 2, "chr1", 1, 500, "+", 0, 60, 50),
            ("R", "f", 1, "chr1", 1, 100, "+", 0, 60, 50),
        ],
        "run_id string, read_id string, mate int, contig string, ordinal int, pos bigint, strand string, nm int, mapq int, read_len int",
    )
    mates = [F.first(F.when(F.col("mate") == m, F.struct(*placed.columns[3:])), ignorenulls=True).alias(f"m{m}") for m in (1, 2)]
    rows = {(r.read_id, r.mate): r for r in mapping.pair_mates(placed.groupBy("run_id", "read_id").agg(*mates)).collect()}
    assert "f" not in {k[0] for k in rows}
    assert (rows[("a", 1)].flag, rows[("a", 1)].tlen) == (1 + 2 + 32 + 64, 250)
    assert (rows[("a", 2)].flag, rows[("a", 2)].tlen) == (1 + 2 + 16 + 128, -250)
    assert rows[("b", 1)].flag == 1 + 8 + 16 + 64 and rows[("b", 1)].tlen == 0
    assert rows[("b", 2)].flag == 1 + 4 + 32 + 128 and rows[("b", 2)].mate_contig == "chr1"
    assert rows[("c", 1)].flag == 1 + 32 + 64 and rows[("c", 1)].tlen == 0
    assert rows[("d", 1)].flag == 1 + 32 + 64 and rows[("d", 1)].tlen == 1950
    assert rows[("e", 1)].tlen == 50 and rows[("e", 2)].tlen == -50
    assert rows[("e", 1)].flag == 1 + 64


@pytest.mark.parametrize("segments", [3])
def test_mismatch_profile_counts_n_as_mismatch(segments):
    read = pd.Series(["ACGTACGTACGTACGTACGTACGT", "NCGTACGTACGTACGTACGTACGT"])
    ref = pd.Series(["ACGTACGTACGTACGTACGTACGA", "NCGTACGTACGTACGTACGTACGT"])
    out = mapping.mismatch_profile_batch(read, ref, pd.Series([8, 8]), segments)
    assert out["nm"].tolist() == [1, 1]
    assert out["first_seed"].tolist() == [0, 1]


def test_similar_repeats_leave_no_hits_but_placements(spark):
    rng = random.Random(11)
    family = "".join(rng.choice("ACGT") for _ in range(600))  # made-up copies of one stretch, each with changes of its own
    copies = [_mutate(rng, family, 24).replace("N", "A") for _ in range(40)]
    text = "".join(copies)
    g = spark.createDataFrame([(1, ">chr1"), *((i + 2, c) for i, c in enumerate(copies))], "line_no bigint, line string")
    starts = [600 * i + 200 for i in range(1, 39)]
    reads = [("R", str(p), 1, text[p : p + 100] if p % 400 else revcomp(text[p : p + 100])) for p in starts]
    r = spark.createDataFrame(reads, "run_id string, read_id string, mate int, seq string")
    hits = mapping.seed_hits(r, mapping.kmer_index(genome.genome_chunks(g)), {32: 0}).collect()
    near = {(str(p), q + 1) for p in starts for q in range(len(text) - 99) if sum(a != b for a, b in zip(text[p : p + 100], text[q : q + 100], strict=True)) <= 2}
    found = [(h.read_id, h.pos) for h in hits]
    assert set(found) == near
    assert len(found) <= 2 * len(near)  # with a difference in the middle segment, from both of the others


def test_copies_that_differ_close_by_are_dropped_in_the_join(spark):
    g = spark.createDataFrame([(1, ">chr1"), (2, "ACGTTGCA" * 50)], "line_no bigint, line string")
    reads = spark.createDataFrame([("R", "a", 1, "ACGTTGCA" * 12)], "run_id string, read_id string, mate int, seq string")
    plan = mapping.seed_hits(reads, mapping.kmer_index(genome.genome_chunks(g)), {32: 0})._jdf.queryExecution().optimizedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join Inner" in line and "there" in line]
    assert joined and all(line.count("bit_count") > 2 for line in joined)


def test_reads_stay_where_they_are_when_their_runs_are_chosen(spark, sf0001):
    plan = jobs.reads_to_map(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert all("strategy=broadcast" in line for line in plan.splitlines() if "Join LeftSemi" in line)


def test_names_of_read_files(spark):
    names = ["a_1.fastq", "_2.fastq", "a_3.fastq", "a_1.fastq.gz", "a\nb_1.fastq", "a\u2028_2.fastq", "a_1.fastq\n", "a b_2.fastq"]  # made up, some with line ends
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    expected = {r.file_name for r in files.where(F.col("file_name").rlike(fastq.FILE_PATTERN)).collect()}
    assert {r.file_name for r in fastq.fastq_files(files).collect()} == expected >= {"a_1.fastq", "_2.fastq", "a b_2.fastq"}


def test_summed_quality():
    qualities = ["", "!", "I" * 150, "5\u00e9~", ""]
    assert duplicates.summed_quality(pd.Series(qualities)).tolist() == [sum(ord(c) - 33 for c in q) for q in qualities]


def test_hits_stay_where_they_are_when_the_genome_is_small(spark, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choice("ACGT") for _ in range(3000))  # a made-up genome
    g = spark.createDataFrame([(1, ">chr1"), (2, text)], "line_no bigint, line string")
    chunks, heads = genome.genome_chunks(g), genome.contig_headers(g)
    reads = [("R", str(n), 1, text[100 * n : 100 * n + n]) for n in range(20, 29)] + [("R", "a", 1, text[700:850])]
    r = spark.createDataFrame(reads, "run_id string, read_id string, mate int, seq string")
    parts = (r, mapping.kmer_index(chunks), mapping.mapping_windows(chunks, heads))
    small = mapping.candidates(*parts)
    joins = [line for line in small._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line and "wstart" in line]
    assert joins and all("strategy=broadcast" in line for line in joins)
    monkeypatch.setattr(mapping, "SENT_BYTES", 0)
    large = mapping.candidates(*parts)
    assert sorted(small.collect()) == sorted(large.collect())
    assert {x.read_id for x in small.collect()} == {x[1] for x in reads}
