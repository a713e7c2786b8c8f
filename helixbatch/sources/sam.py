"""Existing alignments in SAM text, as typed alignment records.

One file ``<run>.sam`` per run.  Header lines start with '@'.  Every other
line is a record when, split on tab, it has at least 11 fields, FLAG, POS,
MAPQ and PNEXT are unsigned decimal integers, FLAG is at most 4095 and TLEN
is a signed decimal integer.  Anything else is set aside as an error row; a
bad line never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.text import SIGNED_INT, UNSIGNED_INT
from helixbatch.sources.lines import strip_suffix


def _fields() -> Column:
    return F.split(F.col("line"), "\t", -1)


def sam_lines_by_run(lines: DataFrame) -> DataFrame:
    """Lines of ``<run>.sam`` files, with run_id from the file name."""
    return lines.select(strip_suffix(F.col("file_name"), ".sam").alias("run_id"), "line_no", "line").where(
        F.col("run_id").isNotNull()
    )


def _checked(lines: DataFrame) -> DataFrame:
    f = _fields()

    def unsigned(i: int) -> Column:
        return F.coalesce(F.get(f, i).rlike(UNSIGNED_INT), F.lit(False))

    return (
        sam_lines_by_run(lines)
        .where(~F.col("line").startswith("@"))
        .withColumn("f", f)
        .withColumn(
            "error",
            F.when(F.size("f") < 11, F.lit("fewer than 11 fields"))
            .when(~unsigned(1), F.lit("FLAG is not an unsigned integer"))
            .when(~unsigned(3), F.lit("POS is not an unsigned integer"))
            .when(~unsigned(4), F.lit("MAPQ is not an unsigned integer"))
            .when(~unsigned(7), F.lit("PNEXT is not an unsigned integer"))
            .when(~F.get(F.col("f"), 8).rlike(SIGNED_INT), F.lit("TLEN is not an integer"))
            .when(F.get(F.col("f"), 1).try_cast("bigint").isNull(), F.lit("FLAG out of range"))
            .when(F.get(F.col("f"), 1).try_cast("bigint") > 4095, F.lit("FLAG above 4095"))
            .when(F.get(F.col("f"), 3).try_cast("bigint").isNull(), F.lit("POS out of range"))
            .when(F.get(F.col("f"), 4).try_cast("int").isNull(), F.lit("MAPQ out of range"))
            .when(F.get(F.col("f"), 8).try_cast("bigint").isNull(), F.lit("TLEN out of range")),
        )
    )


def cigar_length(cigar: Column, ops: str) -> Column:
    """Sum of the lengths of the CIGAR operations in `ops` (0 for '*')."""
    lengths = F.regexp_extract_all(cigar, F.lit(f"([0-9]+)[{ops}]"), 1)
    return F.aggregate(lengths, F.lit(0).try_cast("bigint"), lambda acc, x: acc + x.try_cast("bigint"))


def _records(checked: DataFrame) -> DataFrame:
    f = F.col("f")
    rname = F.get(f, 2)
    contig = F.when(rname != "*", rname)
    rnext = F.get(f, 6)
    seq = F.get(f, 9)
    cigar = F.get(f, 5)
    tags = F.slice(f, 12, F.greatest(F.size(f) - 11, F.lit(0)))
    nm_tag = F.get(F.filter(tags, lambda t: t.startswith("NM:i:")), 0)
    return checked.where(F.col("error").isNull()).select(
        "run_id",
        F.col("line_no").try_cast("bigint").alias("line_no"),
        F.get(f, 0).alias("read_id"),
        F.get(f, 1).try_cast("int").alias("flag"),
        contig.alias("contig"),
        F.when(F.get(f, 3).try_cast("bigint") != 0, F.get(f, 3).try_cast("bigint")).alias("pos"),
        F.get(f, 4).try_cast("int").alias("mapq"),
        F.when(rnext == "=", contig).when(rnext != "*", rnext).alias("mate_contig"),
        F.get(f, 8).try_cast("bigint").alias("tlen"),
        F.when(seq != "*", F.length(seq))
        .otherwise(F.coalesce(cigar_length(cigar, "MIS=X"), F.lit(0)).try_cast("int"))
        .alias("read_len"),
        F.substr(nm_tag, F.lit(6)).try_cast("int").alias("nm"),
        cigar.alias("cigar"),
        F.when(seq != "*", seq).alias("seq"),
        F.xxhash64("line").alias("line_a"),
        F.xxhash64("line", F.lit(1)).alias("line_b"),
    )


def sam_alignments(lines: DataFrame, keep_cigar: bool = False) -> DataFrame:
    """Typed alignment records of every ``<run>.sam`` file; repeated lines stay repeated."""
    recs = _records(_checked(lines)).drop("seq", "line_a", "line_b")
    return recs if keep_cigar else recs.drop("cigar")


def placed_records(lines: DataFrame, without_flags: int, min_mapq: int = 0) -> DataFrame:
    """Records with a position, none of the given flag bits and enough mapping quality, with CIGAR and bases.

    Identical lines of a run count once; they are told by two hashes of the line.
    """
    recs = _records(_checked(lines)).where((F.col("flag").bitwiseAND(without_flags) == 0) & (F.col("mapq") >= min_mapq))
    recs = recs.where(F.col("contig").isNotNull() & F.col("pos").isNotNull())
    return recs.select("run_id", "read_id", "flag", "contig", "pos", "cigar", "seq", "line_a", "line_b").dropDuplicates(["run_id", "line_a", "line_b"]).drop("line_a", "line_b")


def sam_record_errors(lines: DataFrame) -> DataFrame:
    """Record lines that cannot be read, with the reason; header lines and good records are absent."""
    return _checked(lines).where(F.col("error").isNotNull()).select(
        "run_id", F.col("line_no").try_cast("bigint").alias("line_no"), "error"
    )


def read_group_samples(lines: DataFrame) -> DataFrame:
    """Per SAM file, the SM value of its first '@RG' line (by line number)."""
    rg = sam_lines_by_run(lines).where(F.col("line").startswith("@RG"))
    first = rg.groupBy("run_id").agg(F.min_by("line", "line_no").alias("rg_line"))
    sm = F.get(F.filter(F.split("rg_line", "\t", -1), lambda x: x.startswith("SM:")), 0)
    return first.select("run_id", F.substr(sm, F.lit(4)).alias("header_sample"))


def sam_runs(lines: DataFrame) -> DataFrame:
    """Distinct run ids that have a ``<run>.sam`` file."""
    return sam_lines_by_run(lines).select("run_id").distinct()


# Reference SQL (DuckDB) over a view `sam_lines`: typed records and errors.
SAM_CHECKED_SQL = r"""
SELECT regexp_extract(file_name, '^(.*)\.sam$', 1) AS run_id, line_no, line,
       string_split(line, chr(9)) AS f
FROM sam_lines WHERE file_name LIKE '%.sam' AND NOT starts_with(line, '@')
"""

SAM_VALID = r"""(len(f) >= 11 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
  AND regexp_full_match(f[5], '[0-9]+') AND regexp_full_match(f[8], '[0-9]+')
  AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) <= 4095
  AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS INT) IS NOT NULL
  AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL)"""

SAM_ALIGNMENTS_SQL = rf"""
WITH c AS ({SAM_CHECKED_SQL}), v AS (SELECT * FROM c WHERE {SAM_VALID})
SELECT run_id, CAST(line_no AS BIGINT) AS line_no, f[1] AS read_id, CAST(f[2] AS INT) AS flag,
       CASE WHEN f[3] <> '*' THEN f[3] END AS contig,
       CASE WHEN CAST(f[4] AS BIGINT) <> 0 THEN CAST(f[4] AS BIGINT) END AS pos,
       CAST(f[5] AS INT) AS mapq,
       CASE WHEN f[7] = '=' THEN (CASE WHEN f[3] <> '*' THEN f[3] END)
            WHEN f[7] <> '*' THEN f[7] END AS mate_contig,
       CAST(f[9] AS BIGINT) AS tlen,
       CAST(CASE WHEN f[10] <> '*' THEN length(f[10])
            ELSE coalesce(list_sum(list_transform(regexp_extract_all(f[6], '([0-9]+)[MIS=X]', 1),
                                                  lambda x: CAST(x AS BIGINT))), 0) END AS INT) AS read_len,
       TRY_CAST(substr(list_filter(f[12:], lambda t: starts_with(t, 'NM:i:'))[1], 6) AS INT) AS nm,
       f[6] AS cigar
FROM v
"""

SAM_RECORD_ERRORS_SQL = rf"""
WITH c AS ({SAM_CHECKED_SQL})
SELECT run_id, CAST(line_no AS BIGINT) AS line_no, 'bad record' AS error FROM c WHERE NOT coalesce({SAM_VALID}, false)
"""

