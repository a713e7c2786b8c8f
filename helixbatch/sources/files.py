"""A batch's inputs as files in one folder, in the table shapes that the jobs take.

* Text inputs become ``(file_name, line_no, line)`` through
  :func:`helixbatch.sources.lines.read_text_lines`.  Gzipped files are read
  too, one task per file, as gzip can't be split.
* QC archives become ``(path, modification_time, length, content)`` and
  committed records ``(path, modification_time, text)``, with paths below the
  folder.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch import schemas
from helixbatch.sources import lines

GZIP = r"\.gz\z"


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files that match a path pattern, as the cluster's file system sees them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath()) for f in found or ())


class FileInputs:
    """The inputs of a batch, read from its folder when they are first used.

    The folder holds one run table ``*.tsv``, one genome ``*.fa``, and the
    folders ``fastq`` (``<run>_<mate>.fastq``), ``sam``, ``reports``, ``fastqc``
    and ``metrics/samples`` (``<run>.json``), each of which may be empty or
    missing.  All text files may be gzipped.  A missing run table is an error.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_table = self._only("*.tsv", "run table")

    def _only(self, pattern: str, what: str) -> str:
        found = matching_files(self.spark, f"{self.root}/{pattern}{{,.gz}}")
        if len(found) != 1:
            raise FileNotFoundError(f"{self.root} should hold one {what} ({pattern}), but has {len(found)}")
        return found[0]

    def _text_folder(self, name: str, pattern: str) -> DataFrame:
        if not matching_files(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schemas.FILE_LINES)
        rows = lines.read_text_lines(self.spark, f"{self.root}/{name}", glob=pattern + "{,.gz}")
        return rows.withColumn("file_name", F.regexp_replace("file_name", GZIP, ""))

    def _whole_files(self, name: str, pattern: str) -> DataFrame:
        """Whole files of a folder with their path below the batch's folder; Spark's reader leaves out empty ones, which are added."""
        if not matching_files(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schemas.BINARY_FILES)
        raw = self.spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(f"{self.root}/{name}")

        def named(path):
            return F.concat(F.lit(f"{name}/"), F.substring_index(path, "/", -1))

        rows = raw.select(named(F.col("path")).alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")
        listed = self.spark.createDataFrame([(unquote(p),) for p in raw.inputFiles()], "path string").select(named(F.col("path")).alias("path"))
        empty = listed.join(rows.select("path"), "path", "left_anti")
        return rows.unionByName(empty.withColumn("length", F.lit(0).cast("long")).withColumn("content", F.lit(b"")), allowMissingColumns=True)

    @cached_property
    def manifest_lines(self) -> DataFrame:
        return lines.read_text_lines(self.spark, self.run_table).select("line_no", "line")

    @cached_property
    def genome_lines(self) -> DataFrame:
        return lines.read_text_lines(self.spark, self._only("*.fa", "genome")).select("line_no", "line")

    @cached_property
    def fastq_lines(self) -> DataFrame:
        return self._text_folder("fastq", "*.fastq")

    @cached_property
    def sam_lines(self) -> DataFrame:
        return self._text_folder("sam", "*.sam")

    @cached_property
    def report_lines(self) -> DataFrame:
        return self._text_folder("reports", "*.txt")

    @cached_property
    def qc_archives(self) -> DataFrame:
        return self._whole_files("fastqc", "*.zip")

    @cached_property
    def metric_records(self) -> DataFrame:
        return self._whole_files("metrics/samples", "*.json*").select("path", "modification_time", F.col("content").cast("string").alias("text"))
