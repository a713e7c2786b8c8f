"""Committed per-run metric records: one JSON object per file.

Files are named ``metrics/samples/<run>.json``; the presence of that exact
path marks a run as done.  Unfinished writes (``<run>.json.tmp.<pid>``) are
not records.  A record is readable when its text is exactly one JSON object
(indented or on one line) with a non-NULL ``sample_id``.

Parsing uses Spark's JSON reader with the declared 21-column schema, never
inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch import schemas

RECORD_PREFIX = "metrics/samples/"
# Strict JSON, as Python's json module writes and reads it.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def record_path(run_id: Column) -> Column:
    return F.concat(F.lit(RECORD_PREFIX), run_id, F.lit(".json"))


def done_runs(records: DataFrame) -> DataFrame:
    """Run ids whose record file ``metrics/samples/<run>.json`` exists, whatever its text."""
    p = F.col("path")
    run = F.when(
        p.startswith(RECORD_PREFIX) & p.endswith(".json"),
        F.expr(f"substring(path, {len(RECORD_PREFIX) + 1}, length(path) - {len(RECORD_PREFIX) + 5})"),
    )
    return records.select(run.alias("run_id")).where(F.col("run_id").isNotNull()).distinct()


def _one_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", JSON_OPTIONS)
    trimmed = F.regexp_replace(text, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")
    return F.coalesce(
        (F.size(wrapped) == 1) & trimmed.startswith("{") & trimmed.endswith("}"),
        F.lit(False),
    )


def parsed_records(records: DataFrame) -> DataFrame:
    """Every '.json' record file with its parsed object and a problem, if any."""
    files = records.where(F.col("path").endswith(".json"))
    obj = F.from_json(F.col("text"), schemas.METRICS, JSON_OPTIONS)
    return files.select(
        "path",
        "modification_time",
        obj.alias("r"),
        F.when(~_one_object(F.col("text")), F.lit("text is not exactly one JSON object"))
        .when(obj["sample_id"].isNull(), F.lit("sample_id is missing or null"))
        .alias("error"),
    )


def readable_records(records: DataFrame) -> DataFrame:
    """Readable records as 21-column rows, plus their path and file time."""
    return parsed_records(records).where(F.col("error").isNull()).select("path", "modification_time", "r.*")


def summary_rows(records: DataFrame) -> DataFrame:
    """The run summary: one row per readable record file, copies included."""
    return readable_records(records).select(*schemas.METRIC_NAMES)


def record_errors(records: DataFrame) -> DataFrame:
    """Record files the summary cannot read, with the problem."""
    return parsed_records(records).where(F.col("error").isNotNull()).select("path", "error")


def to_record_text(metrics: DataFrame) -> DataFrame:
    """Serialise 21-column rows as one JSON object each, NULLs written out."""
    body = F.to_json(F.struct(*[F.col(c) for c in schemas.METRIC_NAMES]), {"ignoreNullFields": "false"})
    return metrics.select(F.col("sample_id").alias("run_id"), body.alias("text"))
