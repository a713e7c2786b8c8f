"""Coverage, genotypes and base quality calibration against plain versions over the same placements."""

import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from brute_force import parse_fastq, revcomp
from helixbatch.plans import jobs
from test_pileup import genome_of, sam_records


@pytest.fixture(scope="module")
def placed(spark, sf001):
    """Each placed read of the runs to be mapped in the genome's direction, and the spots that are PCR copies."""
    lines = pd.read_parquet(os.path.join(sf001, "fastq_lines.parquet"))
    reads = {(r["run_id"], r["read_id"], r["mate"]): r for r in parse_fastq(list(lines[["file_name", "line_no", "line"]].itertuples(index=False, name=None)))}
    rows = []
    for r in jobs.map_reads(spark, sf001).collect():
        read = reads[r.run_id, r.read_id, r.mate]
        turned = r.strand == "-"
        rows.append((r, revcomp(read["seq"]) if turned else read["seq"], read["qual"][::-1] if turned else read["qual"]))
    return rows, {(r.run_id, r.read_id) for r in jobs.mark_duplicates(spark, sf001).where("duplicate").collect()}


def plain_genotypes(placed, genome):
    rows, copies = placed
    seen = defaultdict(list)
    for r, seq, qual in rows:
        if r.mapq == 60 and (r.run_id, r.read_id) not in copies:
            for k, (base, q) in enumerate(zip(seq, qual, strict=True)):
                if base in "ACGT" and ord(q) - 33 >= 20 and genome[r.contig][r.pos - 1 + k] in "ACGT":
                    seen[r.contig, r.pos + k].append((r.run_id, base, ord(q) - 33))
    out = {}
    for (contig, pos), found in seen.items():
        ref, counts = genome[contig][pos - 1], Counter(b for _, b, _ in found)
        others = sorted((-n, b) for b, n in counts.items() if b != ref)
        if not others or -others[0][0] < 2 or -others[0][0] / (counts[ref] - others[0][0]) < 0.2:
            continue
        alt, f = others[0][1], -others[0][0] / (counts[ref] - others[0][0])
        for run in {r for r, b, _ in found if b in (ref, alt)}:
            mine = [(b == alt, 10 ** (-q / 10)) for r, b, q in found if r == run and b in (ref, alt)]
            weights = []
            for g, prior in enumerate([(1 - f) ** 2, 2 * f * (1 - f), f * f]):
                chances = [(g * (1 - e) + (2 - g) * e) / 2 for _, e in mine]
                weights.append(prior * math.prod(p if is_alt else 1 - p for p, (is_alt, _) in zip(chances, mine, strict=True)))
            best = max(range(3), key=lambda g: (weights[g], -g))
            n_alt = sum(a for a, _ in mine)
            out[run, contig, pos] = (ref, alt, len(mine) - n_alt, n_alt, best, weights[best] / sum(weights))
    return out


def test_cohort_jobs_match_plain_versions(spark, sf001, placed):
    genome = dict(genome_of(sf001))
    expected = plain_genotypes(placed, genome)
    got = {(r.run_id, r.contig, r.pos): tuple(r)[3:] for r in jobs.cohort_genotypes(spark, sf001).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[k][:5] == expected[k][:5] and got[k][5] == pytest.approx(expected[k][5]) for k in got)

    by_run = defaultdict(dict)
    for (run, *site), row in expected.items():
        by_run[run][tuple(site)] = row[4]
    pairs = {}
    for a in by_run:
        for b in by_run:
            if a < b and (common := by_run[a].keys() & by_run[b].keys()):
                pairs[a, b] = (len(common), sum(1 - abs(by_run[a][s] - by_run[b][s]) / 2 for s in common) / len(common))
    found = {(r.run_a, r.run_b): r for r in jobs.sample_mixups(spark, sf001).collect()}
    assert found.keys() == pairs.keys()
    assert all((found[k].sites, found[k].agreement) == pytest.approx(pairs[k]) for k in pairs)
    names = {r.run_id: r.sample_name for r in jobs.batch_runs(spark, sf001).collect() if r.sample_name != "UNKNOWN"}
    assert all(r.same_sample == (names[a] == names[b] if a in names and b in names else None) for (a, b), r in found.items())

    sites, counts = {k[1:] for k in expected}, defaultdict(lambda: [0, 0])
    for r, seq, qual in placed[0]:
        for k, (base, q) in enumerate(zip(seq, qual, strict=True)) if r.mapq == 60 else ():
            ref = genome[r.contig][r.pos - 1 + k]
            if base in "ACGT" and ref in "ACGT" and (r.contig, r.pos + k) not in sites:
                counts[r.run_id, r.mate, ord(q) - 33][0] += 1
                counts[r.run_id, r.mate, ord(q) - 33][1] += base != ref
    got = {(r.run_id, r.mate, r.quality): tuple(r)[3:] for r in jobs.base_quality_calibration(spark, sf001).collect()}
    assert got == {k: (n, bad, pytest.approx(-10 * math.log10((bad + 1) / (n + 2)))) for k, (n, bad) in counts.items()}


def test_genome_coverage_matches_plain_version(spark, sf001, placed):
    genome, depth = dict(genome_of(sf001)), Counter()
    records = list(sam_records(sf001))
    files = set(pd.read_parquet(os.path.join(sf001, "sam_lines.parquet"), columns=["file_name"])["file_name"])
    spans = [(run, f[2], int(f[3]), f[5]) for run, f, _ in {(run, tuple(f), line) for run, f, line in records} if not int(f[1]) & 3844 and int(f[3])]
    spans += [(r.run_id, r.contig, r.pos, f"{len(seq)}M") for r, seq, _ in placed[0] if r.pos and f"{r.run_id}.sam" not in files]
    for run, contig, at, cigar in spans:
        for n, step in re.findall("([0-9]+)([MIDNSHP=X])", cigar) if re.fullmatch("([0-9]+[MIDNSHP=X])+", cigar) else ():
            for k in range(int(n)) if step in "M=X" else ():
                depth[run, contig, at + k] += at + k <= len(genome.get(contig, ""))
            at += int(n) if step in "MDN=X" else 0
    covered, bases = Counter(), Counter()
    for (run, contig, _), n in depth.items():
        covered[run, contig] += n > 0
        bases[run, contig] += n
    runs = {run for run, *_ in records} | {r.run_id for r, *_ in placed[0] if f"{r.run_id}.sam" not in files}
    expected = {(run, c): (len(s), covered[run, c], covered[run, c] / len(s), bases[run, c] / len(s)) for run in runs for c, s in genome.items() if s}
    assert {(r.run_id, r.contig): tuple(r)[2:] for r in jobs.genome_coverage(spark, sf001).collect()} == expected
