"""Tool reports kept from earlier batches, reduced to the metrics they carry.

Three report kinds per run, all numbered text lines:

* ``<run>.flagstat.txt``: one ``N + M label`` count per line.  A line takes
  the first rule whose text it contains; the last matching line of a rule
  sets its count (so a later 'primary mapped (' line overrides 'mapped (').
  A matching line whose first token is not an integer fails the report.
* ``<run>.samtools_stats.txt``: ``SN<tab>label:<tab>value`` lines; the last
  line whose value is a decimal number wins.
* ``<run>.idxstats.txt``: ``name<tab>length<tab>mapped<tab>unmapped`` lines.

Each reduction is one group-by on the report file, pivoting with
``max_by(value, line_no)``; no report text is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.text import DECIMAL, SIGNED_INT, first_token, strip_ws
from helixbatch.sources.lines import strip_suffix

FLAGSTAT = ".flagstat.txt"
STATS = ".samtools_stats.txt"
IDXSTATS = ".idxstats.txt"
REPORT_SUFFIXES = (FLAGSTAT, STATS, IDXSTATS)

# Flag-report rules, in the order a line is tested: (count, contains, must not contain).
FLAG_RULES = [
    ("total", " in total", None),
    ("mapped", " mapped (", "mate mapped"),
    ("properly_paired", " properly paired (", None),
    ("singletons", " singletons (", None),
    ("duplicates", " duplicates", None),
]

# Stats-report line prefixes of the three values.
STATS_PREFIXES = {
    "average_read_length": "SN\taverage length:\t",
    "insert_size_mean": "SN\tinsert size average:\t",
    "insert_size_sd": "SN\tinsert size standard deviation:\t",
}


def report_lines_of(lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of one report kind, with the run id from the file name."""
    return lines.select(strip_suffix(F.col("file_name"), suffix).alias("run_id"), "line_no", "line").where(
        F.col("run_id").isNotNull()
    )


def _flag_rule(line: Column) -> Column:
    rule = None
    for name, needle, unless in FLAG_RULES:
        cond = line.contains(needle)
        if unless:
            cond = cond & ~line.contains(unless)
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return rule


def _tagged_flag_lines(lines: DataFrame) -> DataFrame:
    tagged = report_lines_of(lines, FLAGSTAT).select(
        "run_id", "line_no", _flag_rule(F.col("line")).alias("rule"), first_token(F.col("line")).alias("token")
    )
    return tagged.withColumn("value", F.when(F.col("token").rlike(SIGNED_INT), F.col("token").try_cast("bigint")))


def flag_report_lines(lines: DataFrame) -> DataFrame:
    """Flag-report lines that match a rule: ``(run_id, line_no, rule, token, value)``."""
    return _tagged_flag_lines(lines).where(F.col("rule").isNotNull())


def flag_report_failures(lines: DataFrame) -> DataFrame:
    """Flag reports with a counted line whose first token is not an integer."""
    bad = flag_report_lines(lines).where(F.col("value").isNull())
    return bad.groupBy("run_id").agg(F.min_by("token", "line_no").alias("token"), F.min("line_no").alias("line_no"))


def flagstat_counts(lines: DataFrame) -> DataFrame:
    """Five counts per flag report; reports with an unreadable count are absent."""
    names = [n for n, _, _ in FLAG_RULES]
    per_file = (
        _tagged_flag_lines(lines)
        .groupBy("run_id")
        .agg(
            F.bool_or(F.col("rule").isNotNull() & F.col("value").isNull()).alias("_bad"),
            *[
                F.max_by(F.when(F.col("rule") == n, F.col("value")), F.when(F.col("rule") == n, F.col("line_no"))).alias(n)
                for n in names
            ],
        )
    )
    return per_file.where(~F.col("_bad")).select("run_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def stats_report_values(lines: DataFrame) -> DataFrame:
    """Mean read length and insert size mean and SD per stats report (NULL when unusable)."""
    rows = report_lines_of(lines, STATS)
    value = strip_ws(F.substring_index(F.col("line"), "\t", -1))
    number = F.when(value.rlike(DECIMAL), value.try_cast("double"))
    cols = []
    for name, prefix in STATS_PREFIXES.items():
        usable = F.col("line").startswith(prefix) & number.isNotNull()
        cols.append(F.max_by(F.when(usable, number), F.when(usable, F.col("line_no"))).alias(name))
    return rows.groupBy("run_id").agg(*cols)


def idxstats_rollup(lines: DataFrame) -> DataFrame:
    """Per contig report: total mapped count and the number of contigs above 0."""
    rows = report_lines_of(lines, IDXSTATS)
    fields = F.split(F.col("line"), "\t", -1)
    third = strip_ws(F.get(fields, 2))
    mapped = F.when((F.size(fields) >= 4) & third.rlike(SIGNED_INT), third.try_cast("bigint"))
    return rows.withColumn("_m", mapped).groupBy("run_id").agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("total_mapped"),
        F.count_if(F.col("_m") > 0).cast("bigint").alias("contigs_with_mapped"),
    )


def report_runs(lines: DataFrame) -> DataFrame:
    """Run ids with a report whose name is run + '.' + ... + a report suffix.

    Every prefix of the file name that ends before a '.' is a candidate run
    id, so "name starts with run + '.'" becomes an equi-join on run_id.
    """
    from helixbatch.functions.text import dot_prefixes

    names = lines.select("file_name").distinct()
    ends = F.lit(False)
    for s in REPORT_SUFFIXES:
        ends = ends | F.col("file_name").endswith(s)
    return names.where(ends).select(F.explode(dot_prefixes(F.col("file_name"))).alias("run_id")).distinct()


def exact_report_runs(lines: DataFrame) -> DataFrame:
    """Run ids with a report named exactly run + one of the three suffixes."""
    names = lines.select("file_name").distinct()
    return names.select(
        F.coalesce(*[strip_suffix(F.col("file_name"), s) for s in REPORT_SUFFIXES]).alias("run_id")
    ).where(F.col("run_id").isNotNull()).distinct()


def agreement(report_counts: DataFrame, alignment_counts: DataFrame) -> DataFrame:
    """Side by side: a run's kept flag report and the counts recounted from its records."""
    names = [n for n, _, _ in FLAG_RULES]
    r = report_counts.select("run_id", *[F.col(n).alias(f"report_{n}") for n in names])
    a = alignment_counts.select("run_id", *[F.col(n).alias(f"alignment_{n}") for n in names])
    same = F.lit(True)
    for n in names:
        same = same & (F.col(f"report_{n}") == F.col(f"alignment_{n}"))
    cols = [c for n in names for c in (f"report_{n}", f"alignment_{n}")]
    return r.join(a, "run_id").select("run_id", *cols, same.alias("agrees"))


# Reference SQL (DuckDB) over a view `report_lines`.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_REPORT_RUN = r"regexp_extract(file_name, '^(.*)\.{kind}\.txt$', 1)"


def _flag_case() -> str:
    parts = []
    for name, needle, unless in FLAG_RULES:
        cond = f"contains(line, '{needle}')" + (f" AND NOT contains(line, '{unless}')" if unless else "")
        parts.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


FLAGSTAT_COUNTS_SQL = rf"""
WITH l AS (
  SELECT {_REPORT_RUN.format(kind="flagstat")} AS run_id, line_no, {_flag_case()} AS rule,
         regexp_extract(line, '^{_WS}*([^\s\x{{0B}}\x{{85}}\p{{Z}}]+)', 1) AS token
  FROM report_lines WHERE file_name LIKE '%.flagstat.txt'
), v AS (
  SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS value FROM l
)
SELECT run_id,
  coalesce(arg_max(value, line_no) FILTER (WHERE rule = 'total'), 0) AS total,
  coalesce(arg_max(value, line_no) FILTER (WHERE rule = 'mapped'), 0) AS mapped,
  coalesce(arg_max(value, line_no) FILTER (WHERE rule = 'properly_paired'), 0) AS properly_paired,
  coalesce(arg_max(value, line_no) FILTER (WHERE rule = 'singletons'), 0) AS singletons,
  coalesce(arg_max(value, line_no) FILTER (WHERE rule = 'duplicates'), 0) AS duplicates
FROM v GROUP BY run_id
HAVING count(*) FILTER (WHERE rule IS NOT NULL AND value IS NULL) = 0
"""

_STATS_VALUE = (
    r"CASE WHEN regexp_full_match(regexp_replace(string_split(line, chr(9))[-1], "
    r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), "
    r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(string_split(line, chr(9))[-1], "
    r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END"
)


def _stats_col(name: str, prefix: str) -> str:
    p = prefix.replace("\t", "' || chr(9) || '")
    return f"arg_max(v, line_no) FILTER (WHERE starts_with(line, '{p}') AND v IS NOT NULL) AS {name}"


STATS_REPORT_VALUES_SQL = f"""
WITH l AS (SELECT {_REPORT_RUN.format(kind="samtools_stats")} AS run_id, line_no, line, {_STATS_VALUE} AS v
           FROM report_lines WHERE file_name LIKE '%.samtools_stats.txt')
SELECT run_id, {", ".join(_stats_col(n, p) for n, p in STATS_PREFIXES.items())} FROM l GROUP BY run_id
"""

IDXSTATS_ROLLUP_SQL = rf"""
WITH l AS (SELECT {_REPORT_RUN.format(kind="idxstats")} AS run_id, string_split(line, chr(9)) AS f
           FROM report_lines WHERE file_name LIKE '%.idxstats.txt'),
m AS (SELECT run_id, CASE WHEN len(f) >= 4 AND regexp_full_match(
        regexp_replace(f[3], '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?[0-9]+')
        THEN TRY_CAST(regexp_replace(f[3], '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT) END AS mapped FROM l)
SELECT run_id, CAST(coalesce(sum(mapped), 0) AS BIGINT) AS total_mapped,
       count(*) FILTER (WHERE mapped > 0) AS contigs_with_mapped
FROM m GROUP BY run_id
"""
