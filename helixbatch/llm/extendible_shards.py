"""Shards of bounded size by extendible hashing.

A document's shard is given by the first bits of its hash.  All shards start
with as many bits as the whole corpus needs; only those over the limit are
split on a further bit, until each fits.  The directory has a slot for every
value of the longest prefix in use, and several slots may name one shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixbatch.session import materialise

SHARD_BYTES = 16 << 20
#: So many further bits are counted at a time.
STEP = 6
HASH_BITS = 60


def prefix(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """Slots of `depth` + STEP bits: the depth of the first prefix that fits, its bytes, and whether there is one.

    rows: hash, n_bytes.  A prefix that holds a single hash cannot be split
    and counts as fitting.
    """
    last = min(depth + STEP, HASH_BITS)
    slots = rows.groupBy(prefix(last).alias("slot")).agg(F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    slots = slots.withColumn("top", F.shiftright("slot", last - depth)).repartition("top")
    fits, sizes = [], []
    for d in range(depth, last + 1):
        inside = Window.partitionBy("top", F.shiftright("slot", last - d))
        slots = slots.withColumn(f"size_{d}", F.sum("n_bytes").over(inside)).withColumn(f"one_{d}", F.min("low").over(inside) == F.max("high").over(inside))
        fit = (F.col(f"size_{d}") <= limit) | F.col(f"one_{d}")
        fits.append(F.when(fit, F.lit(d)))
        sizes.append(F.when(fit, F.col(f"size_{d}")))
    return slots.select("slot", F.coalesce(*fits).alias("depth"), F.coalesce(*sizes).alias("shard_bytes"))


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Each document's shard: doc_id, n_bytes, shard (hash prefix as 0s and 1s), depth, shard_bytes.

    Shards hold at most `limit` bytes of text.  A single longer text, or equal
    rows that are too many, have a shard of their own, which shard_bytes
    shows.  A null text has 0 bytes.  Equal rows share a shard.
    """
    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("hash"))
    rows = materialise(rows, "shard-hashes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth, done = max(0, int(math.log2(max(1, total / limit)))), None
    while True:
        last = min(depth + STEP, HASH_BITS)
        found = rows.withColumn("slot", prefix(last)).join(directory(rows, depth, limit), "slot")
        found = materialise(found, "shard-slots")
        bits = F.expr(f"lpad(conv(shiftright(hash, {HASH_BITS} - depth), 10, 2), depth, '0')")
        fitting = found.where(F.col("depth").isNotNull()).select("doc_id", "n_bytes", bits.alias("shard"), "depth", "shard_bytes")
        done = fitting if done is None else done.unionByName(fitting)
        rows = found.where(F.col("depth").isNull()).select("doc_id", "n_bytes", "hash")
        if last == HASH_BITS or rows.isEmpty():
            return done
        depth = last + 1


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, of at most 16 MB of text each."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
