"""Declared schemas of every table the batch reads or writes.

Schemas are never inferred: inference sorts JSON columns alphabetically and
types an all-NULL metric as string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The per-run output record, in its published column order.
METRIC_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sample_id", T.StringType()),
    ("sample_name", T.StringType()),
    ("total_reads", T.LongType()),
    ("mapped_reads", T.LongType()),
    ("mapping_rate", T.DoubleType()),
    ("properly_paired_reads", T.LongType()),
    ("properly_paired_rate", T.DoubleType()),
    ("duplicate_reads", T.LongType()),
    ("duplicate_rate", T.DoubleType()),
    ("singletons", T.LongType()),
    ("singleton_rate", T.DoubleType()),
    ("average_read_length", T.DoubleType()),
    ("insert_size_mean", T.DoubleType()),
    ("insert_size_sd", T.DoubleType()),
    ("idxstats_total_mapped", T.LongType()),
    ("idxstats_ref_with_mapped", T.LongType()),
    ("fastqc_pass", T.LongType()),
    ("fastqc_warn", T.LongType()),
    ("fastqc_fail", T.LongType()),
    ("cram_path", T.StringType()),
    ("timestamp", T.DoubleType()),
]

METRICS = T.StructType([T.StructField(n, t, True) for n, t in METRIC_COLUMNS])
METRIC_NAMES = [n for n, _ in METRIC_COLUMNS]

# Raw inputs as the batch finds them: text files as numbered lines.
FILE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
# Binary files (QC archives) and whole-text files (committed records).
BINARY_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)
TEXT_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

RUNS = "line_no bigint, run_id string, sample_name string"

ALIGNMENT_COLUMNS = [
    "run_id",
    "line_no",
    "read_id",
    "flag",
    "contig",
    "pos",
    "mapq",
    "mate_contig",
    "tlen",
    "read_len",
    "nm",
]

FAILURES = "run_id string, stage string, error string"
