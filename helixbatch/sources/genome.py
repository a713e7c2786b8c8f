"""The reference genome from FASTA text, as fixed-width chunk rows per contig.

A '>' line opens a contig named by the text after '>' up to the first white
space; later non-empty lines are its sequence (upper-cased, so soft-masking
is dropped).  No contig is ever held in one cell or one task:

* each sequence line takes the last header above it, which is carried from one
  block of lines to the next;
* its offset inside the contig is a prefix sum over blocks of lines plus a
  bounded window inside each block;
* its bases are cut at chunk boundaries and reassembled per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixbatch.functions.text import WS, strip_ws

CHUNK = 1000
# Headers and offsets are carried over blocks of 2**16 line numbers.
LINE_BLOCK_BITS = 16


def contig_headers(lines: DataFrame) -> DataFrame:
    """``(contig, ordinal, header_line)``, one row per '>' line.

    The header table has one row per contig, bounded by the genome.
    """
    text = strip_ws(F.col("line"))
    heads = lines.select("line_no", text.alias("text")).where(F.col("text").startswith(">"))
    order = Window.orderBy("line_no")
    return heads.select(
        F.regexp_extract("text", rf"^>([^{WS}]*)", 1).alias("contig"),
        F.row_number().over(order).cast("int").alias("ordinal"),
        F.col("line_no").alias("header_line"),
    )


def sequence_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Sequence lines with their contig: ``(contig, ordinal, line_no, seq, block)``.

    Each line takes the last header above it.  That is a running maximum inside
    each block of lines; a table with one row per block carries the last header
    of the earlier blocks over.  The work is in proportion to the lines, however
    many contigs there are.
    """
    headers = contig_headers(lines) if headers is None else headers
    text = lines.select("line_no", F.upper(strip_ws(F.col("line"))).alias("seq"), F.shiftright("line_no", LINE_BLOCK_BITS).alias("block")).where("seq != ''")
    header = F.when(F.col("seq").startswith(">"), F.col("line_no"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = text.groupBy("block").agg(F.max(header).alias("last")).select("block", F.max("last").over(before).alias("carried"))
    inside = Window.partitionBy("block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = text.withColumn("above", F.max(header).over(inside)).where(~F.col("seq").startswith(">")).join(carried, "block")
    named = seen.withColumn("header_line", F.coalesce("above", "carried")).join(headers.select("contig", "ordinal", "header_line"), "header_line")
    return named.select("contig", "ordinal", "line_no", "seq", "block")


def line_offsets(seq_lines: DataFrame) -> DataFrame:
    """Add ``offset``: 0-based position of the line's first base inside its contig."""
    sized = seq_lines.withColumn("_len", F.length("seq").cast("bigint"))
    per_block = sized.groupBy("contig", "block").agg(F.sum("_len").alias("_blen"))
    before = Window.partitionBy("contig").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_off = per_block.select("contig", "block", F.coalesce(F.sum("_blen").over(before), F.lit(0)).alias("_boff"))
    inside = Window.partitionBy("contig", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn("_loff", F.coalesce(F.sum("_len").over(inside), F.lit(0)))
        .join(block_off, ["contig", "block"])
        .withColumn("offset", F.col("_boff") + F.col("_loff"))
        .drop("block", "_boff", "_loff")
    )


def genome_chunks(lines: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``(contig, start, seq)``: bases start .. start + chunk - 1 (1-based), the last chunk shorter."""
    placed = line_offsets(sequence_lines(lines))
    first = F.floor(F.col("offset") / chunk).cast("bigint")
    last = F.floor((F.col("offset") + F.col("_len") - 1) / chunk).cast("bigint")
    pieces = placed.select("contig", "offset", "seq", "_len", F.explode(F.sequence(first, last)).alias("_c"))
    cut_from = F.greatest(F.col("_c") * chunk - F.col("offset"), F.lit(0))
    cut_to = F.least((F.col("_c") + 1) * chunk - F.col("offset"), F.col("_len"))
    pieces = pieces.select(
        "contig",
        "_c",
        F.struct(
            (F.col("offset") + cut_from).alias("at"),
            F.substring("seq", (cut_from + 1).cast("int"), (cut_to - cut_from).cast("int")).alias("bases"),
        ).alias("piece"),
    )
    return pieces.groupBy("contig", "_c").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["bases"]), "").alias("seq")
    ).select("contig", (F.col("_c") * chunk + 1).alias("start"), "seq")


def genome_key(chunks: DataFrame) -> str:
    """A fingerprint of the genome's contigs and bases, by which tables made from it are kept."""
    total = chunks.agg(F.count("*").alias("n"), F.sum(F.xxhash64("contig", "start", "seq").cast("decimal(20,0)")).alias("hash")).first()
    return f"{total['n']}-{int(total['hash'] or 0) & (2**64 - 1):016x}"


def contig_lengths(lines: DataFrame) -> DataFrame:
    """The contig catalogue: ``(contig, ordinal, length)``; contigs without sequence have length 0."""
    headers = contig_headers(lines)
    lengths = sequence_lines(lines, headers).groupBy("contig", "ordinal").agg(
        F.sum(F.length("seq")).cast("bigint").alias("length")
    )
    return headers.join(lengths, ["contig", "ordinal"], "left").select(
        "contig", "ordinal", F.coalesce(F.col("length"), F.lit(0)).cast("bigint").alias("length")
    )


def chunk_windows(chunks: DataFrame, overlap: int) -> DataFrame:
    """Chunks extended with the first `overlap` bases of the next chunk.

    A self equi-join on (contig, next start); any window of up to
    ``overlap + 1`` bases starting in a chunk lies inside its extended row.
    """
    nxt = chunks.select(
        "contig",
        F.col("start").alias("_next_start"),
        F.substring("seq", 1, overlap).alias("_tail"),
    )
    joined = chunks.alias("c").join(
        nxt.alias("n"),
        (F.col("c.contig") == F.col("n.contig")) & (F.col("n._next_start") == F.col("c.start") + F.length("c.seq")),
        "left",
    )
    return joined.select(
        F.col("c.contig").alias("contig"),
        F.col("c.start").alias("start"),
        F.concat(F.col("c.seq"), F.coalesce(F.col("n._tail"), F.lit(""))).alias("seq"),
        F.length("c.seq").alias("own_len"),
    )
