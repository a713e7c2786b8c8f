import random

from helixbatch.operators.breakpoints import breakpoints
from helixbatch.plans import jobs
from helixbatch.sources import sam


def grouped(records, near, min_pairs):
    """Plain statement: compare every two pairs."""
    reads = {}
    for run, read, flag, contig, pos in records:
        reads.setdefault((run, read), []).append((flag, (contig, pos, "-" if flag & 16 else "+")))
    pairs = []
    for (run, _), rows in reads.items():
        if len(rows) == 2 and any(a[0] & 64 and b[0] & 128 for a, b in (rows, rows[::-1])):
            pairs.append((run, *sorted(r[1] for r in rows)))
    group = list(range(len(pairs)))
    for i, p in enumerate(pairs):
        for j, q in enumerate(pairs[:i]):
            if group[i] != group[j] and all(a[0] == b[0] and a[2] == b[2] and abs(a[1] - b[1]) <= near for a, b in zip(p[1:], q[1:])):
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for g in set(group):
        mine = [p for p, of in zip(pairs, group) if of == g]
        if len(mine) >= min_pairs:
            ends = [x for e in (1, 2) for x in (mine[0][e][0], mine[0][e][2], min(p[e][1] for p in mine), max(p[e][1] for p in mine))]
            out.append((*ends, len(mine), len({p[0] for p in mine})))
    return sorted(out)


def rows_of(spark, records, near):
    df = spark.createDataFrame(records, "run_id string, read_id string, flag int, contig string, pos long")
    return sorted(map(tuple, breakpoints(df, near).collect()))


def test_breakpoints_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    records = []
    for i in range(900):
        run, (a, b) = f"r{rng.randrange(4)}", rng.choice([("c1", "c1"), ("c1", "c2"), ("c2", "c1")])
        strands = [rng.choice([0, 16]) for _ in range(2)]
        for flag, strand, contig in zip((65, 129), strands, (a, b)):
            records.append((run, f"q{i}", flag | strand, contig, rng.randrange(1, 150)))
    records += [("r0", "alone", 65, "c1", 5), ("r0", "first twice", 65, "c1", 5), ("r0", "first twice", 65, "c1", 9)]
    records += [("r0", "three", f, "c1", 5) for f in (65, 129, 129)]
    for near in (4, 9):
        found = rows_of(spark, records, near)
        assert found == grouped(records, near, 2)
        assert len(found) > 20


def test_a_long_chain_is_one_breakpoint(spark):
    records = [("r", str(i), flag, "c", base + 500 * i) for i in range(200) for flag, base in ((65, 1), (129, 900_000))]
    assert rows_of(spark, records, 500) == [("c", "+", 1, 99501, "c", "+", 900000, 999500, 200, 1)]
    assert rows_of(spark, records, 499) == []
    assert rows_of(spark, records[:0], 500) == []


def test_breakpoints_of_kept_alignments(spark, sf001):
    records = sam.sam_alignments(spark.read.parquet(f"{sf001}/sam_lines.parquet"), keep_cigar=True).drop("line_no")
    kept = records.where("flag & 3854 = 0 AND mapq >= 20 AND contig IS NOT NULL AND pos IS NOT NULL").distinct()
    expected = grouped([tuple(r) for r in kept.select("run_id", "read_id", "flag", "contig", "pos").collect()], 500, 2)
    assert sorted(map(tuple, jobs.structural_breakpoints(spark, sf001).collect())) == expected != []
