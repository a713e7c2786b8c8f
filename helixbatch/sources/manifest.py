"""The run manifest: a tab-separated run table, one run per line.

Lines are split on tab only, so quotes are ordinary characters.  Field 0 is
the run accession and field ``sample_col`` (zero-based) the sample name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.text import strip_ws

SAMPLE_COL = 29
UNKNOWN = "UNKNOWN"


def manifest_runs(lines: DataFrame, sample_col: int = SAMPLE_COL) -> DataFrame:
    """One row per valid manifest line: ``(line_no, run_id, sample_name)``.

    A line is dropped when its untrimmed first field is exactly 'Run' (the
    header; 'Run ' is kept) or its trimmed first field is empty.  A short row
    or a blank sample field gives 'UNKNOWN'.  Repeated accessions are kept.
    """
    fields = F.split(F.col("line"), "\t", -1)
    first = F.get(fields, 0)
    run_id = strip_ws(first)
    sample = strip_ws(F.get(fields, sample_col))
    return (
        lines.select("line_no", first.alias("_f0"), run_id.alias("run_id"), sample.alias("_sample"))
        .where((F.col("_f0") != "Run") & (F.col("run_id") != ""))
        .select(
            F.col("line_no").cast("bigint").alias("line_no"),
            "run_id",
            F.when(F.coalesce(F.col("_sample"), F.lit("")) == "", F.lit(UNKNOWN))
            .otherwise(F.col("_sample"))
            .alias("sample_name"),
        )
    )


def limit_runs(runs: DataFrame, max_runs: int = 0) -> DataFrame:
    """The first `max_runs` valid lines in file order; 0 or less keeps all.

    Planned as a distributed top-k, not a driver-side take.
    """
    if max_runs and max_runs > 0:
        return runs.orderBy("line_no").limit(max_runs)
    return runs


def first_line_per_run(runs: DataFrame) -> DataFrame:
    """Keep, for each run_id, its row with the lowest line_no."""
    best = F.min_by(F.struct("line_no", "sample_name"), F.col("line_no"))
    return runs.groupBy("run_id").agg(best.alias("_b")).select(
        F.col("_b.line_no").alias("line_no"), "run_id", F.col("_b.sample_name").alias("sample_name")
    )


def first_runs(runs: DataFrame, max_runs: int = 0) -> DataFrame:
    """The batch's runs: limit in line order first, then one row per accession."""
    return first_line_per_run(limit_runs(runs, max_runs))


def repeated_accessions(runs: DataFrame) -> DataFrame:
    """Accessions on two or more valid lines, with how often and how many sample names."""
    return (
        runs.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("line_no").alias("first_line_no"),
            F.count_distinct("sample_name").alias("sample_names"),
        )
        .where(F.col("occurrences") >= 2)
    )


# Reference SQL (DuckDB) for the manifest jobs, over a view `manifest_lines`.
# White space is the Unicode White_Space set, as in the Spark code.
_TRIM = r"regexp_replace({x}, '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g')"

MANIFEST_RUNS_SQL = f"""
WITH f AS (
  SELECT line_no, string_split(line, chr(9)) AS p FROM manifest_lines
), t AS (
  SELECT line_no, p[1] AS f0, {_TRIM.format(x="p[1]")} AS run_id,
         CASE WHEN len(p) >= 30 THEN {_TRIM.format(x="p[30]")} END AS s
  FROM f
)
SELECT CAST(line_no AS BIGINT) AS line_no, run_id,
       CASE WHEN s IS NULL OR s = '' THEN 'UNKNOWN' ELSE s END AS sample_name
FROM t WHERE f0 <> 'Run' AND run_id <> ''
"""

FIRST_RUNS_SQL = f"""
WITH r AS (SELECT * FROM ({MANIFEST_RUNS_SQL}) ORDER BY line_no LIMIT 25)
SELECT min(line_no) AS line_no, run_id, arg_min(sample_name, line_no) AS sample_name
FROM r GROUP BY run_id
"""

REPEATED_ACCESSIONS_SQL = f"""
SELECT run_id, count(*) AS occurrences, min(line_no) AS first_line_no,
       count(DISTINCT sample_name) AS sample_names
FROM ({MANIFEST_RUNS_SQL}) GROUP BY run_id HAVING count(*) >= 2
"""

FIRST_LINE_PER_RUN_SQL = f"""
SELECT min(line_no) AS line_no, run_id, arg_min(sample_name, line_no) AS sample_name
FROM ({MANIFEST_RUNS_SQL}) GROUP BY run_id
"""
