"""Keep the run summary current while committed records keep arriving.

The source is a stream of record files ``(path, modification_time, text)``
(for instance the record folder read with Spark's file source, or the stored
record table).  Records are parsed exactly as the batch summary parses them;
a streaming aggregation keeps, per sample_id, the record with the greatest
``timestamp`` (ties: later file time, then greater path).  The state holds
one row per run, so it is bounded by the number of runs, not by the number
of files seen.  Each micro-batch publishes the complete latest table with an
idempotent overwrite, so a restart from the checkpoint replays the last batch
without duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch import schemas
from helixbatch.sinks.stores import exists
from helixbatch.sources import records


def latest_per_run(files: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation: one latest readable record per sample_id."""
    parsed = records.readable_records(files)
    order = F.struct(
        F.col("timestamp").alias("_ts"),
        F.col("modification_time").alias("_mt"),
        F.col("path").alias("_p"),
        F.struct(*schemas.METRIC_NAMES).alias("r"),
    )
    return parsed.groupBy("sample_id").agg(F.max(order).alias("best")).select("best.r.*")


def record_table_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Stored record tables (Parquet rows of path, modification_time, text) as a stream, oldest file first."""
    reader = spark.readStream.schema(schemas.TEXT_FILES).option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def record_file_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw JSON record files of a folder as a stream, in modification-time order."""
    raw = (
        spark.readStream.schema("value string")
        .option("wholetext", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", True)
        .text(folder)
    )
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("value").alias("text"),
    )


def run_latest_summary(files: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the stream that maintains the summary at `target`."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        latest_per_run(files)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
        if not exists(files.sparkSession, target):  # there was no record at all
            files.sparkSession.createDataFrame([], schemas.METRICS).write.parquet(target)
    return query


def read_latest_summary(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.METRICS).parquet(target)
