"""Per-run statistics of alignment records, from their SAM flags.

SAM flag bits: 1 paired, 2 proper pair, 4 unmapped, 8 mate unmapped,
16 reverse, 32 mate reverse, 64 first, 128 second, 256 secondary,
512 failed QC, 1024 duplicate, 2048 supplementary.

All aggregates group by run (or run and contig) and are combined map-side
before the shuffle, so a run holding a large share of the records costs one
partial row per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.text import safe_rate


def _bits(mask: int, value: int) -> Column:
    return F.col("flag").bitwiseAND(F.lit(mask)) == F.lit(value)


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


# (mask, value) of each count; primary-only and all-record variants.
PRIMARY_PREDICATES = {
    "total": (512, 0),
    "mapped": (2820, 0),
    "properly_paired": (2823, 3),
    "singletons": (2829, 9),
    "duplicates": (3840, 1024),
}
ALL_RECORD_PREDICATES = {**PRIMARY_PREDICATES, "mapped": (516, 0), "duplicates": (1536, 1024)}

COUNT_NAMES = ["total", "mapped", "properly_paired", "singletons", "duplicates"]
RATE_NAMES = {
    "mapping_rate": "mapped",
    "properly_paired_rate": "properly_paired",
    "duplicate_rate": "duplicates",
    "singleton_rate": "singletons",
}


def flag_count_columns(primary_only: bool = True) -> list[Column]:
    preds = PRIMARY_PREDICATES if primary_only else ALL_RECORD_PREDICATES
    return [_count(_bits(*preds[n])).alias(n) for n in COUNT_NAMES]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the four rates over `total`; 0.0 when the total is 0."""
    return counts.select(
        "*", *[safe_rate(F.col(c), F.col("total")).alias(r) for r, c in RATE_NAMES.items()]
    )


def flag_counts(alignments: DataFrame, primary_only: bool = True, rates: bool = True) -> DataFrame:
    """Per run: total, mapped, properly paired, singleton and duplicate records."""
    counts = alignments.groupBy("run_id").agg(*flag_count_columns(primary_only))
    return with_rates(counts) if rates else counts


def length_stat_columns(primary_mask: int = 2304) -> list[Column]:
    primary = _bits(primary_mask, 0)
    insert = _bits(2317, 1) & (F.col("mate_contig") == F.col("contig")) & (F.col("tlen") > 0)
    tlen = F.when(insert, F.col("tlen").cast("double"))
    return [
        F.avg(F.when(primary, F.col("read_len").cast("double"))).alias("average_read_length"),
        F.avg(tlen).alias("insert_size_mean"),
        F.stddev_pop(tlen).alias("insert_size_sd"),
    ]


def length_stats(alignments: DataFrame, primary_mask: int = 2304) -> DataFrame:
    """Per run: mean read length of primary records, insert size mean and population SD.

    Insert size counts each pair once: primary, paired, both mates mapped,
    same contig and positive TLEN.
    """
    return alignments.groupBy("run_id").agg(*length_stat_columns(primary_mask))


def rollup_columns() -> list[Column]:
    """Mapped records with a contig, and how many distinct contigs they fall on.

    The set of contig names per run is bounded by the genome's contigs (plus
    the few names records use that the genome lacks), so it is kept as a
    small set in the aggregation buffer instead of a distinct-count rewrite
    that would duplicate every row.
    """
    mapped = _bits(4, 0) & F.col("contig").isNotNull()
    return [
        _count(mapped).alias("total_mapped"),
        F.size(F.collect_set(F.when(mapped, F.col("contig")))).cast("bigint").alias("contigs_with_mapped"),
    ]


def contig_rollup(alignments: DataFrame) -> DataFrame:
    """Per run: mapped records over all contigs and how many contigs received any."""
    return alignments.groupBy("run_id").agg(*rollup_columns())


def contig_counts(alignments: DataFrame, contigs: DataFrame) -> DataFrame:
    """Per run and contig, mapped and unmapped records, listing contigs that got none.

    Records with no contig count under '*'.  The catalogue of contigs
    (genome contigs plus '*') is bounded by the genome, not by the data; it
    is evaluated once as a scalar array and expanded per run, so no join
    product is planned.
    """
    keyed = alignments.select("run_id", F.coalesce(F.col("contig"), F.lit("*")).alias("contig"), "flag")
    counted = keyed.groupBy("run_id", "contig").agg(
        _count(_bits(4, 0)).alias("mapped"), _count(~_bits(4, 0)).alias("unmapped")
    )
    names = contigs.select("contig").union(contigs.sparkSession.range(1).select(F.lit("*").alias("contig")))
    catalogue = names.agg(F.array_distinct(F.collect_list("contig"))).scalar()
    runs = counted.select("run_id").distinct()
    grid = runs.select("run_id", F.explode(catalogue).alias("contig"))
    return (
        grid.join(counted, ["run_id", "contig"], "full_outer")
        .select(
            "run_id",
            "contig",
            F.coalesce(F.col("mapped"), F.lit(0)).cast("bigint").alias("mapped"),
            F.coalesce(F.col("unmapped"), F.lit(0)).cast("bigint").alias("unmapped"),
        )
    )


def reference_span(cigar: Column) -> Column:
    """Reference bases a record covers: M, D, N, = and X lengths of its CIGAR (1 for '*')."""
    from helixbatch.sources.sam import cigar_length

    return F.when(cigar == "*", F.lit(1)).otherwise(F.coalesce(cigar_length(cigar, "MDN=X"), F.lit(0)))


def region_from_store(store: DataFrame, contig: str, start: int, end: int) -> DataFrame:
    """Records of a coordinate-sorted store overlapping [start, end] on `contig` (1-based, inclusive).

    A record spans the M, D, N, = and X lengths of its CIGAR, 1 for '*'.
    The store carries each record's reference end (``ref_end``), so all three
    predicates are plain column comparisons that reach the Parquet scan: run
    folders are listed once and row groups whose position range misses the
    region are skipped by their statistics.
    """
    return store.where((F.col("contig") == contig) & (F.col("pos") <= end) & (F.col("ref_end") >= start))


def run_stats(alignments: DataFrame) -> DataFrame:
    """Flag counts, length statistics and the contig rollup of each run, in one pass."""
    return alignments.groupBy("run_id").agg(
        *flag_count_columns(True),
        *length_stat_columns(),
        *rollup_columns(),
    )


# Reference SQL (DuckDB) over views `sam_lines` and `genome_lines`.
def _sam_sql() -> str:
    from helixbatch.sources.sam import SAM_ALIGNMENTS_SQL

    return SAM_ALIGNMENTS_SQL


def _flag_sql(preds: dict[str, tuple[int, int]]) -> str:
    return ", ".join(f"count(*) FILTER (WHERE (flag & {m}) = {v}) AS {n}" for n, (m, v) in preds.items())


FLAG_COUNTS_SQL = f"""
WITH c AS (SELECT run_id, {_flag_sql(PRIMARY_PREDICATES)} FROM ({_sam_sql()}) GROUP BY run_id)
SELECT *, coalesce(mapped / nullif(total, 0), 0.0) AS mapping_rate,
       coalesce(properly_paired / nullif(total, 0), 0.0) AS properly_paired_rate,
       coalesce(duplicates / nullif(total, 0), 0.0) AS duplicate_rate,
       coalesce(singletons / nullif(total, 0), 0.0) AS singleton_rate
FROM c
"""

FLAG_COUNTS_ALL_RECORDS_SQL = f"""
SELECT run_id, {_flag_sql(ALL_RECORD_PREDICATES)} FROM ({_sam_sql()}) GROUP BY run_id
"""

_INSERT = "(flag & 2317) = 1 AND mate_contig = contig AND tlen > 0"
LENGTH_STATS_SQL = f"""
SELECT run_id, avg(read_len) FILTER (WHERE (flag & 2304) = 0) AS average_read_length,
       avg(tlen) FILTER (WHERE {_INSERT}) AS insert_size_mean,
       stddev_pop(tlen) FILTER (WHERE {_INSERT}) AS insert_size_sd
FROM ({_sam_sql()}) GROUP BY run_id
"""

CONTIG_ROLLUP_SQL = f"""
SELECT run_id, count(*) FILTER (WHERE (flag & 4) = 0 AND contig IS NOT NULL) AS total_mapped,
       count(DISTINCT contig) FILTER (WHERE (flag & 4) = 0) AS contigs_with_mapped
FROM ({_sam_sql()}) GROUP BY run_id
"""

GENOME_CONTIGS_SQL = r"""
SELECT regexp_extract(regexp_replace(line, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
                      '^>([^\s\x{0B}\x{85}\p{Z}]*)', 1) AS contig
FROM genome_lines
WHERE starts_with(regexp_replace(line, '^[\s\x{0B}\x{85}\p{Z}]+', '', 'g'), '>')
"""

CONTIG_COUNTS_SQL = f"""
WITH a AS (SELECT run_id, coalesce(contig, '*') AS contig, flag FROM ({_sam_sql()})),
runs AS (SELECT DISTINCT run_id FROM a),
cat AS (SELECT contig FROM ({GENOME_CONTIGS_SQL}) UNION SELECT '*'),
keys AS (SELECT run_id, contig FROM runs, cat UNION SELECT DISTINCT run_id, contig FROM a)
SELECT k.run_id, k.contig,
       count(a.flag) FILTER (WHERE (a.flag & 4) = 0) AS mapped,
       count(a.flag) FILTER (WHERE (a.flag & 4) <> 0) AS unmapped
FROM keys k LEFT JOIN a ON a.run_id = k.run_id AND a.contig = k.contig
GROUP BY k.run_id, k.contig
"""

REGION_ALIGNMENTS_SQL = f"""
WITH a AS ({_sam_sql()}),
s AS (SELECT *, CASE WHEN cigar = '*' THEN 1 ELSE coalesce(list_sum(list_transform(
        regexp_extract_all(cigar, '([0-9]+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) END AS span FROM a)
SELECT run_id, line_no, read_id, flag, pos, mapq FROM s
WHERE contig = 'chr2' AND pos IS NOT NULL AND pos <= 15000 AND pos + span - 1 >= 1001
"""


def insert_size_histogram(alignments: DataFrame, bin_width: int = 50) -> DataFrame:
    """Per run, pairs by insert size bin (each pair once, as for the mean).

    ``bin_start`` is the lower edge of a ``bin_width``-wide bin.  Combined
    map-side: a task sends one partial count per run and bin.
    """
    insert = _bits(2317, 1) & (F.col("mate_contig") == F.col("contig")) & (F.col("tlen") > 0)
    return (
        alignments.where(insert)
        .groupBy("run_id", (F.floor(F.col("tlen") / bin_width) * bin_width).cast("bigint").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def mapq_distribution(alignments: DataFrame) -> DataFrame:
    """Per run and mapping quality, primary mapped records and their share of the run's primary mapped."""
    mapped = alignments.where(_bits(2820, 0))
    counts = mapped.groupBy("run_id", "mapq").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("run_id").agg(F.sum("records").alias("_t"))
    return counts.join(totals, "run_id").select("run_id", "mapq", "records", (F.col("records") / F.col("_t")).alias("share"))


INSERT_SIZE_HISTOGRAM_SQL = f"""
SELECT run_id, CAST(floor(tlen / 50) * 50 AS BIGINT) AS bin_start, count(*) AS pairs
FROM ({_sam_sql()}) WHERE {_INSERT} GROUP BY ALL
"""

MAPQ_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT run_id, mapq, count(*) AS records FROM ({_sam_sql()}) WHERE (flag & 2820) = 0 GROUP BY ALL)
SELECT run_id, mapq, records, records / sum(records) OVER (PARTITION BY run_id) AS share FROM c
"""
