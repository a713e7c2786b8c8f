"""Each job against an independent DuckDB statement of what it returns."""

import pytest

from compare import assert_same
from helixbatch.operators import alignment_stats, reports
from helixbatch.plans import jobs
from helixbatch.sources import manifest, sam

CASES = {
    "manifest_runs": (jobs.manifest_runs, manifest.MANIFEST_RUNS_SQL, ()),
    "first_runs": (jobs.first_runs, manifest.FIRST_RUNS_SQL, ()),
    "manifest_repeated_accessions": (jobs.manifest_repeated_accessions, manifest.REPEATED_ACCESSIONS_SQL, ()),
    "sam_alignments": (jobs.sam_alignments, sam.SAM_ALIGNMENTS_SQL, ()),
    "sam_record_errors": (jobs.sam_record_errors, sam.SAM_RECORD_ERRORS_SQL, ("error",)),
    "flag_counts": (jobs.flag_counts, alignment_stats.FLAG_COUNTS_SQL, ()),
    "flag_counts_all_records": (jobs.flag_counts_all_records, alignment_stats.FLAG_COUNTS_ALL_RECORDS_SQL, ()),
    "length_stats": (jobs.length_stats, alignment_stats.LENGTH_STATS_SQL, ()),
    "contig_counts": (jobs.contig_counts, alignment_stats.CONTIG_COUNTS_SQL, ()),
    "contig_rollup": (jobs.contig_rollup, alignment_stats.CONTIG_ROLLUP_SQL, ()),
    "region_alignments": (jobs.region_alignments, alignment_stats.REGION_ALIGNMENTS_SQL, ()),
    "insert_size_histogram": (jobs.insert_size_histogram, alignment_stats.INSERT_SIZE_HISTOGRAM_SQL, ()),
    "mapq_distribution": (jobs.mapq_distribution, alignment_stats.MAPQ_DISTRIBUTION_SQL, ()),
    "flagstat_counts": (jobs.flagstat_counts, reports.FLAGSTAT_COUNTS_SQL, ()),
    "stats_report_values": (jobs.stats_report_values, reports.STATS_REPORT_VALUES_SQL, ()),
    "idxstats_rollup": (jobs.idxstats_rollup, reports.IDXSTATS_ROLLUP_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql, drop = CASES[name]
    assert_same(job(spark, sf001), sf001, sql, drop)
