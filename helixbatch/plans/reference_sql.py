"""Independent DuckDB statements of what the jobs return, over the input tables as views.

Each statement lives beside the code it checks; this module only collects
them by job name for the test suite.
"""

from __future__ import annotations

from helixbatch.operators import alignment_stats, reports
from helixbatch.sources import manifest, sam

REFERENCE_SQL: dict[str, str] = {
    "manifest_runs": manifest.MANIFEST_RUNS_SQL,
    "first_runs": manifest.FIRST_RUNS_SQL,
    "manifest_repeated_accessions": manifest.REPEATED_ACCESSIONS_SQL,
    "sam_alignments": sam.SAM_ALIGNMENTS_SQL.replace(",\n       f[6] AS cigar", ""),
    "flag_counts": alignment_stats.FLAG_COUNTS_SQL,
    "flag_counts_all_records": alignment_stats.FLAG_COUNTS_ALL_RECORDS_SQL,
    "length_stats": alignment_stats.LENGTH_STATS_SQL,
    "contig_counts": alignment_stats.CONTIG_COUNTS_SQL,
    "contig_rollup": alignment_stats.CONTIG_ROLLUP_SQL,
    "region_alignments": alignment_stats.REGION_ALIGNMENTS_SQL,
    "insert_size_histogram": alignment_stats.INSERT_SIZE_HISTOGRAM_SQL,
    "mapq_distribution": alignment_stats.MAPQ_DISTRIBUTION_SQL,
    "flagstat_counts": reports.FLAGSTAT_COUNTS_SQL,
    "stats_report_values": reports.STATS_REPORT_VALUES_SQL,
    "idxstats_rollup": reports.IDXSTATS_ROLLUP_SQL,
}
