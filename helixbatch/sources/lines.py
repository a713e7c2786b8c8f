"""Text files as numbered lines.

Every text input of the batch (run manifest, FASTA, FASTQ, SAM, tool reports)
is handled as a table of ``(file_name, line_no, line)``.  This module reads
such tables from text files or from Parquet, and gives each line its
position among the lines of its file without ever putting a whole file in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Lines are counted in blocks of 2**16 consecutive line numbers: each block
# is ranked in its own window, and blocks are offset by a prefix sum over a
# table with one row per block.
BLOCK_BITS = 16


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)`` with 1-based line numbers.

    Splits of one file are read by different tasks.  Each split numbers its
    own lines from ``monotonically_increasing_id`` (increasing within a task),
    and a small table with one row per split supplies the offset of the
    split inside its file, so no task ever holds a whole file.
    """
    reader = spark.read.format("text").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    w = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name",
        "block_start",
        "first_id",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"),
    )
    return raw.join(splits, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )


def rank_in_file(df: DataFrame, key: str | list[str] = "file_name", order: str = "line_no", name: str = "rank") -> DataFrame:
    """Add the 0-based position of each row among the rows of its file, by `order`.

    Line numbers may jump, so the position is a rank, not the line number.
    Rows are ranked within blocks of consecutive line numbers (bounded
    windows), and each block is offset by the number of rows in earlier
    blocks of the same file.  A huge file is spread over many tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    blocked = df.withColumn("_blk", F.shiftright(F.col(order), BLOCK_BITS))
    counts = blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*keys, "_blk").orderBy(order)
    return (
        blocked.withColumn("_r", F.row_number().over(local))
        .join(offsets, [*keys, "_blk"])
        .withColumn(name, F.col("_off") + F.col("_r") - 1)
        .drop("_blk", "_r", "_off")
    )


def strip_suffix(col: Column, suffix: str) -> Column:
    """The name without `suffix` when it ends with it, else NULL."""
    return F.when(col.endswith(F.lit(suffix)), col.substr(F.lit(1), F.length(col) - F.lit(len(suffix))))
