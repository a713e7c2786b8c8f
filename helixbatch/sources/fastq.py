"""Paired-end reads from FASTQ text: ``<run>_1.fastq`` and ``<run>_2.fastq``.

Lines are taken in line-number order with one trailing CR removed, and
consecutive groups of four are records.  Line numbers may jump, so a line's
place in its record comes from its rank in the file, computed in blocks of
consecutive line numbers so that even a very large file is spread over many
tasks.  Records are assembled inside the ranking window; only records that
cross a block edge need a (small) group-by.

A record is well-formed when all four lines exist, line 1 starts with '@',
line 3 with '+', and bases and qualities have the same length.  Malformed
records are kept aside with their file and position, never dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixbatch.functions.text import WS, drop_one_cr
from helixbatch.sources.lines import BLOCK_BITS

FILE_PATTERN = r"^(.*)_([12])\.fastq$"
#: What ends a line in a pattern; names without it are told by their last letters, which is much cheaper per line.
LINE_ENDS = "\n\r\u0085\u2028\u2029"


def _on_one_line(name: Column) -> Column:
    return reduce(Column.__and__, (~name.contains(end) for end in LINE_ENDS))


def _is_fastq(name: Column) -> Column:
    """Whether a file name fits FILE_PATTERN."""
    plain = _on_one_line(name)
    return (plain & (name.endswith("_1.fastq") | name.endswith("_2.fastq"))) | (~plain & name.rlike(FILE_PATTERN))


def fastq_files(lines: DataFrame) -> DataFrame:
    """One row per FASTQ file: ``(file_name, run_id, mate)``."""
    return _named(lines.select("file_name").distinct().where(_is_fastq(F.col("file_name"))))


def _named(names: DataFrame) -> DataFrame:
    """Add run_id and mate, as the file's name tells them."""
    return names.withColumns({
        "run_id": F.regexp_extract("file_name", FILE_PATTERN, 1),
        "mate": F.regexp_extract("file_name", FILE_PATTERN, 2).try_cast("int"),
    })


def _assembled(lines: DataFrame) -> DataFrame:
    """Four-line groups, assembled where they lie, with a small shuffle only at block edges.

    Lines are ranked inside blocks of consecutive line numbers (as in
    :func:`helixbatch.sources.lines.rank_in_file`, but counted from 1, so that
    a file without gaps has whole records in each block), and the same window
    gives each line the next three lines of its block.  A record whose four
    lines lie in one block is assembled there, with no further shuffle.  Only
    the lines of records that cross a block edge (at most a few per block) are
    grouped by record number; blocks without any are not ranked for it.
    """
    blocked = lines.withColumn("_blk", F.shiftright(F.col("line_no") - 1, BLOCK_BITS))
    counts = blocked.groupBy("file_name", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = _named(counts.select("file_name", "_blk", "_n", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_off")))
    local = Window.partitionBy("file_name", "_blk").orderBy("line_no")

    def ranked(blocks: DataFrame, *more: Column) -> DataFrame:
        placed = blocks.select("file_name", "_blk", "_r", "line", *more).join(offsets, ["file_name", "_blk"])
        rank = F.col("_off") + F.col("_r") - 1
        return placed.withColumns({"_part": rank % 4, "record_no": F.floor(rank / 4) + 1})

    following = {f"_l{k}": F.lead("line", k).over(local) for k in (1, 2, 3)}
    inside = (F.col("_part") == 0) & (F.col("_r") + 3 <= F.col("_n"))
    whole = ranked(blocked.withColumns({"_r": F.row_number().over(local), **following}), *map(F.col, following)).where(inside).select(
        "run_id", "mate", "file_name", "record_no", F.lit(4).cast("bigint").alias("n_lines"),
        F.col("line").alias("header"), F.col("_l1").alias("bases"), F.col("_l2").alias("plus"), F.col("_l3").alias("quals"),
    )
    # Lines of records that cross a block edge: the record's start is in an
    # earlier block, or its last line is beyond this block's end.
    uneven = offsets.where((F.col("_off") % 4 != 0) | ((F.col("_off") + F.col("_n")) % 4 != 0)).select("file_name", "_blk")
    crossing = ranked(blocked.join(F.broadcast(uneven), ["file_name", "_blk"], "left_semi").withColumn("_r", F.row_number().over(local))).where(
        ((F.col("_r") - F.col("_part")) < 1) | ((F.col("_r") - F.col("_part") + 3) > F.col("_n"))
    )

    def line_at(k: int) -> Column:
        return F.max(F.when(F.col("_part") == k, F.col("line")))

    edges = crossing.groupBy("run_id", "mate", "file_name", "record_no").agg(
        F.count(F.lit(1)).alias("n_lines"), line_at(0).alias("header"), line_at(1).alias("bases"),
        line_at(2).alias("plus"), line_at(3).alias("quals"),
    )
    return whole.unionByName(edges)


def fastq_records(lines: DataFrame) -> DataFrame:
    """Every four-line group with its parts and, if malformed, the reason.

    Columns: file_name, run_id, mate, record_no (1-based), header, bases,
    plus, quals, n_lines, error.  Names are parsed per block of lines, and
    CRs removed per record after the shuffle, not per line before it.
    """
    candidates = lines.select("file_name", "line_no", "line").where(F.col("file_name").endswith(".fastq"))
    groups = _assembled(candidates.where(_is_fastq(F.col("file_name"))))
    groups = groups.select(
        "file_name",
        "run_id",
        "mate",
        F.col("record_no").cast("bigint").alias("record_no"),
        "n_lines",
        *[drop_one_cr(F.col(c)).alias(c) for c in ("header", "bases", "plus", "quals")],
    )
    error = (
        F.when(F.col("n_lines") < 4, F.format_string("incomplete record: %d of 4 lines", F.col("n_lines")))
        .when(~F.col("header").startswith("@"), F.lit("header line does not start with '@'"))
        .when(~F.col("plus").startswith("+"), F.lit("third line does not start with '+'"))
        .when(F.length("bases") != F.length("quals"), F.lit("bases and qualities differ in length"))
    )
    return groups.withColumn("error", error)


def reads_from_records(records: DataFrame) -> DataFrame:
    """Well-formed records as reads: ``(run_id, read_id, mate, seq, qual)``."""
    return records.where(F.col("error").isNull()).select(
        "run_id",
        F.regexp_extract("header", rf"^@([^{WS}]*)", 1).alias("read_id"),
        "mate",
        F.upper("bases").alias("seq"),
        F.col("quals").alias("qual"),
    )


def fastq_reads(lines: DataFrame) -> DataFrame:
    """One row per well-formed record of every mate file."""
    return reads_from_records(fastq_records(lines))


def fastq_record_errors(lines: DataFrame) -> DataFrame:
    """One row per malformed record: file, 1-based record number and the reason."""
    return fastq_records(lines).where(F.col("error").isNotNull()).select(
        "file_name", F.col("record_no").cast("bigint").alias("record_no"), "error"
    )


def mate_consistency(files: DataFrame, reads: DataFrame) -> DataFrame:
    """Per run with a FASTQ file: both files present, reads per mate, shared and unshared spots."""
    per_file = files.groupBy("run_id").agg(
        F.bool_or(F.col("mate") == 1).alias("_has1"), F.bool_or(F.col("mate") == 2).alias("_has2")
    )
    spots = reads.groupBy("run_id", "read_id").agg(
        F.count_if(F.col("mate") == 1).alias("_n1"), F.count_if(F.col("mate") == 2).alias("_n2")
    )
    per_run = spots.groupBy("run_id").agg(
        F.sum("_n1").cast("bigint").alias("reads_1"),
        F.sum("_n2").cast("bigint").alias("reads_2"),
        F.count_if((F.col("_n1") > 0) & (F.col("_n2") > 0)).cast("bigint").alias("paired"),
        F.count_if((F.col("_n1") > 0) & (F.col("_n2") == 0)).cast("bigint").alias("only_1"),
        F.count_if((F.col("_n1") == 0) & (F.col("_n2") > 0)).cast("bigint").alias("only_2"),
    )
    zero = F.lit(0).cast("bigint")
    return per_file.join(per_run, "run_id", "left").select(
        "run_id",
        (F.col("_has1") & F.col("_has2")).alias("has_both_files"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("reads_1", "reads_2", "paired", "only_1", "only_2")],
    )
