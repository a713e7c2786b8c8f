"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, root), where root holds the tables labels and
benchmark, and returns what it keeps of docs with the same columns; the last
returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch.llm.benchmark_decontamination import without_benchmark
from helixbatch.llm.cost_packing import pack_documents
from helixbatch.llm.edit_dedup import without_near_copies
from helixbatch.llm.given_columns import set_aside
from helixbatch.llm.quality_classifier import score_quality
from helixbatch.llm.repeated_passages import CUT, without_repeats
from helixbatch.session import materialise


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    rows, given = set_aside(docs, ["quality_score"])
    return score_quality(rows, spark.read.parquet(f"{root}/labels.parquet")).where("quality_score >= 0.5").select(*given)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies."""
    return without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that occur earlier; n_chars counts what remains."""
    rows, given = set_aside(docs, CUT)
    cut = without_repeats(rows).where("size(removed) = 0 or octet_length(kept) > 0")
    return cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*given)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, root), f"corpus-{name}")
    return docs
