"""Stores the batch writes: alignments, per-run statistics, records, summary.

* Alignments are stored per run (``partitionBy('run_id')``) in coordinate
  order: rows are range-partitioned on (run, coordinate) and sorted inside
  each task, so a large run is written by many tasks in order and parquet
  row-group statistics on contig and position let region reads skip data.
  Rewriting a run replaces only that run (dynamic partition overwrite).
* Per-run statistics are stored the same way, one table per kind.
* Metric records are JSON objects, one folder per run, appended and never
  rewritten; a record is the run's done marker, so it is written last.
* The summary is overwritten as Parquet and as one CSV file with a header.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helixbatch import schemas
from helixbatch.session import materialise, shuffle_partitions
from helixbatch.sources import records as rec

DYNAMIC = {"partitionOverwriteMode": "dynamic"}
#: Rows that one task of a store's range sort should get, about 200 MB of alignments.
ROWS_PER_TASK = 2_000_000


def coordinate_order(df: DataFrame, contigs: DataFrame, tiebreak: list[str] | None = None) -> tuple[DataFrame, list[Column]]:
    """Attach genome order and return the sort key of the coordinate order.

    Genome contigs in header order, then contigs absent from the genome by
    name, each by position; records without contig or position last.  The
    `tiebreak` columns (unique per record) end the key, so that range
    partitioning can split a pile-up of records at one position.
    """
    keyed = df.join(contigs.select("contig", F.col("ordinal").alias("_ord")), "contig", "left").withColumn(
        "_unplaced", F.col("contig").isNull() | F.col("pos").isNull()
    )
    key = [
        F.col("run_id"),
        F.col("_unplaced"),
        F.col("_ord").asc_nulls_last(),
        F.col("contig").asc_nulls_last(),
        F.col("pos").asc_nulls_last(),
        *[F.col(c) for c in (tiebreak or [])],
    ]
    return keyed, key


def write_sorted_by_run(df: DataFrame, contigs: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write rows per run in coordinate order, replacing only the runs present in `df`.

    Range partitioning on (run, coordinate) splits a large run over many
    tasks; each task's file is sorted and the files follow the range order.
    The range bounds come from a sampling pass over the input, so the keyed
    rows are first written once to the work folder: the sample and the sort
    then read Parquet instead of parsing the source text twice, and a lost
    executor during the sort does not send the job back to the text.  The
    number of tasks grows with the rows, counted while they are written, unless
    `partitions` gives it.
    """
    unique = [c for c in ("read_id", "mate", "line_no") if c in df.columns]
    keyed, key = coordinate_order(df, contigs, unique)
    written = Observation()
    keyed = materialise(keyed.observe(written, F.count("*").alias("rows")), "coordinate-keyed")
    n = partitions or max(shuffle_partitions(df.sparkSession), -(-written.get["rows"] // ROWS_PER_TASK))
    ordered = keyed.repartitionByRange(n, *key).sortWithinPartitions(*key)
    ordered.select(*df.columns).write.mode("overwrite").options(**DYNAMIC).partitionBy("run_id").parquet(path)


def write_per_run(df: DataFrame, path: str) -> None:
    """Store a per-run table partitioned by run, replacing only those runs."""
    df.write.mode("overwrite").options(**DYNAMIC).partitionBy("run_id").parquet(path)


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at `path`, built and written first unless an earlier write of it was completed."""
    if not exists(spark, f"{path}/_SUCCESS"):  # absent while a write is unfinished
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def commit_records(metrics: DataFrame, existing: DataFrame, folder: str) -> None:
    """Append one JSON record per new run; runs that already have a record are left alone.

    Committing the same rows again adds nothing, since their runs are then
    done.  The store is read back with :func:`record_files`.
    """
    spark = metrics.sparkSession
    done = rec.done_runs(record_files(spark, existing, folder))
    fresh = metrics.join(done.withColumnRenamed("run_id", "sample_id"), "sample_id", "left_anti")
    rec.to_record_text(fresh).write.mode("append").partitionBy("run_id").text(folder)


def record_files(spark: SparkSession, existing: DataFrame, folder: str) -> DataFrame:
    """The record store as ``(path, modification_time, text)``: existing files plus committed ones.

    Committed records carry their logical name ``metrics/samples/<run>.json``.
    """
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("run_id", T.StringType())])
    if exists(spark, folder):
        written = spark.read.schema(schema).option("wholetext", True).text(folder).select(
            rec.record_path(F.col("run_id")).alias("path"),
            F.col("_metadata.file_modification_time").alias("modification_time"),
            F.col("value").alias("text"),
        )
    else:
        written = spark.createDataFrame([], schemas.TEXT_FILES)
    return existing.select("path", "modification_time", "text").unionByName(written)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a store folder exists, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_summary(summary: DataFrame, parquet_path: str, csv_path: str, preview: bool = False) -> None:
    """Overwrite the Parquet summary and a one-file CSV summary ordered by sample_id."""
    summary.write.mode("overwrite").parquet(parquet_path)
    spark = summary.sparkSession
    stored = spark.read.schema(schemas.METRICS).parquet(parquet_path)
    stored.orderBy("sample_id").coalesce(1).write.mode("overwrite").option("header", True).csv(csv_path)
    if preview:
        stored.orderBy("sample_id").show(truncate=False)


def read_summary(spark: SparkSession, parquet_path: str) -> DataFrame:
    return spark.read.schema(schemas.METRICS).parquet(parquet_path)
