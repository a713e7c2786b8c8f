"""Properties: counts agree with a report rendered from them, rates stay in [0, 1],
and results do not depend on how the input is partitioned."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helixbatch.operators import alignment_stats, read_qc, reports
from helixbatch.sources import fastq

FLAGS = st.lists(st.integers(min_value=0, max_value=4095), min_size=0, max_size=60)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _alignments(spark, flags):
    rows = [("R", i, int(f), "chr1", 10) for i, f in enumerate(flags)] or [("R", 0, 4, None, None)]
    return spark.createDataFrame(rows, "run_id string, line_no bigint, flag int, contig string, pos bigint")


def _render_flag_report(c: dict) -> list[str]:
    """Flag report lines in the tool's layout (with primary lines) for given counts."""
    return [
        f"{c['total']} + 0 in total (QC-passed reads + QC-failed reads)",
        f"{c['all_mapped']} + 0 mapped (0.00% : N/A)",
        f"{c['mapped']} + 0 primary mapped (0.00% : N/A)",
        f"{c['all_dup']} + 0 duplicates",
        f"{c['duplicates']} + 0 primary duplicates",
        f"{c['properly_paired']} + 0 properly paired (0.00% : N/A)",
        "0 + 0 with itself and mate mapped",
        f"{c['singletons']} + 0 singletons (0.00% : N/A)",
        "0 + 0 with mate mapped to a different chr",
    ]


@SLOW
@given(FLAGS)
def test_flag_counts_equal_report_of_the_same_records(spark, flags):
    aln = _alignments(spark, flags)
    prim = alignment_stats.flag_counts(aln).collect()[0]
    allr = alignment_stats.flag_counts(aln, primary_only=False, rates=False).collect()[0]
    want = {
        "total": sum(1 for f in flags if f & 512 == 0),
        "mapped": sum(1 for f in flags if f & 2820 == 0),
        "properly_paired": sum(1 for f in flags if f & 2823 == 3),
        "singletons": sum(1 for f in flags if f & 2829 == 9),
        "duplicates": sum(1 for f in flags if f & 3840 == 1024),
    }
    if flags:
        assert {k: prim[k] for k in want} == want
    for r in ("mapping_rate", "properly_paired_rate", "duplicate_rate", "singleton_rate"):
        assert 0.0 <= prim[r] <= 1.0
    for k in want:
        assert allr[k] >= prim[k]
    counts = dict(prim.asDict(), all_mapped=allr["mapped"], all_dup=allr["duplicates"])
    lines = [("R.flagstat.txt", i + 1, line) for i, line in enumerate(_render_flag_report(counts))]
    parsed = reports.flagstat_counts(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).collect()[0]
    assert {k: parsed[k] for k in want} == {k: prim[k] for k in want}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "fastq_lines.parquet"))

    def run(df):
        reads = fastq.fastq_reads(df)
        prof = read_qc.position_profile(reads).collect()
        mods = read_qc.read_qc_modules(reads).collect()
        return sorted(tuple(r) for r in prof), sorted(tuple(r) for r in mods)

    a = run(lines.repartition(1))
    b = run(lines.repartition(7, "line"))
    # Floating-point sums depend on the order partial results are combined in.
    assert len(a[1]) == len(b[1])
    for x, y in zip(a[1], b[1]):
        assert x[:3] == y[:3] and x[4] == y[4]
        assert (x[3] is None and y[3] is None) or abs(x[3] - y[3]) < 1e-9
    assert len(a[0]) == len(b[0])
    for x, y in zip(a[0], b[0]):
        assert x[:4] == y[:4] and all(abs(p - q) < 1e-9 for p, q in zip(x[4:], y[4:]))
