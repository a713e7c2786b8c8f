"""The batch's raw inputs, as stored tables under one folder.

Each input is a Parquet table named after what it holds:

* ``manifest_lines`` (line_no, line): the run table.
* ``genome_lines`` (line_no, line): the FASTA genome.
* ``fastq_lines`` (file_name, line_no, line): ``<run>_<mate>.fastq`` files.
* ``sam_lines`` (file_name, line_no, line): ``<run>.sam`` files.
* ``report_lines`` (file_name, line_no, line): kept tool reports.
* ``qc_archives`` (path, modification_time, length, content): QC zips.
* ``metric_records`` (path, modification_time, text): committed JSON records.

Text files on disk can be brought into the same shape with
:func:`helixbatch.sources.lines.read_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixbatch import schemas

TABLES = (
    "manifest_lines",
    "genome_lines",
    "fastq_lines",
    "sam_lines",
    "report_lines",
    "qc_archives",
    "metric_records",
)


# Declared schema of each input table; nothing is inferred from the files.
SCHEMAS = {
    "manifest_lines": schemas.LINES,
    "genome_lines": schemas.LINES,
    "fastq_lines": schemas.FILE_LINES,
    "sam_lines": schemas.FILE_LINES,
    "report_lines": schemas.FILE_LINES,
    "qc_archives": schemas.BINARY_FILES,
    "metric_records": schemas.TEXT_FILES,
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table read with its declared schema; a missing table is an error, not an empty result."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path) if name in SCHEMAS else spark.read.parquet(path)


class Inputs:
    """Lazily opened input tables of one batch folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return table(self.spark, self.root, name)
        raise AttributeError(name)
