"""Document quality by supervised subword embeddings.

Every hashed word, word pair and character n-gram has a learned vector.  A
document is the average of its vectors, and a softmax layer turns that average
into class probabilities.  Vectors and layer are trained together by stochastic
gradient descent on a bounded sample of labelled documents.

The softmax layer is linear and so is the average, so for scoring each bucket's
vector is folded into one number, its share in the difference between the two
classes.  Scoring is then one table look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.subwords import BITS, collected, linear_scores, training_rows
from helixbatch.llm.text_arrays import text_slices

#: The most labelled documents that training reads.
TRAINING_DOCUMENTS = 4000


def train(labels: np.ndarray, buckets: np.ndarray, shares: np.ndarray, bounds: np.ndarray, size: int = 8, passes: int = 6, batch: int = 64, rate: float = 0.1, bits: int = BITS) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; return each bucket's and the constant share of class 1's logit."""
    random = np.random.Generator(np.random.PCG64(11))
    n = len(labels)
    if not n:
        return np.zeros(1 << bits, np.float32), 0.0
    used = np.flatnonzero(np.bincount(buckets, minlength=1 << bits))
    buckets = np.searchsorted(used, np.arange(1 << bits))[buckets]
    vectors = random.normal(0, 0.1, (size, len(used))).astype(np.float32)
    layer = random.normal(0, 0.1, (2, size)).astype(np.float32)
    constant = np.log([(labels == 0).sum() + 1.0, (labels == 1).sum() + 1.0]).astype(np.float32)
    squares, layer_squares = np.full(vectors.shape, 1e-8, np.float32), np.full(layer.shape, 1e-8, np.float32)
    for _ in range(passes):
        order = random.permutation(n)
        for rows in np.split(order, range(batch, n, batch)):
            lengths = bounds[rows + 1] - bounds[rows]
            own = np.repeat(np.arange(len(rows)), lengths)
            at = np.arange(len(own)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(bounds[rows], lengths)
            ids, share = buckets[at], shares[at]
            means = np.stack([np.bincount(own, share * v[ids], len(rows)) for v in vectors], 1)
            logits = means @ layer.T + constant
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), labels[rows]] -= 1
            back, layer_step = chance @ layer, chance.T @ means
            for k in range(size):
                step = np.bincount(ids, share * back[own, k], len(used)).astype(np.float32)
                squares[k] += step * step
                vectors[k] -= rate * step / np.sqrt(squares[k])
            layer_squares += layer_step**2
            layer -= rate * layer_step / np.sqrt(layer_squares)
    table = np.zeros(1 << bits, np.float32)
    table[used] = (layer[1] - layer[0]) @ vectors
    return table, float(constant[1] - constant[0])


def score_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """`documents` with `quality_score`, the probability of quality 1.

    documents: doc_id, text and any other columns, which are kept.  labels:
    doc_id, quality (0 or 1).  usable: which label rows may be learned from.
    Only the text is an input of the score.  A null or empty text gets the
    share of class 1 among the training rows; with no labels every score is
    0.5.  Repeated rows are scored alike.
    """
    usable = F.lit(True) if usable is None else usable
    marks, *rest = collected(training_rows(documents, labels, ["quality"], usable, most), ["quality"])
    model = documents.sparkSession.sparkContext.broadcast(train((marks[:, 0] > 0).astype(int), *rest))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, constant = model.value
        for rows, data, offsets in text_slices(batches):
            logit = constant + linear_scores(data, offsets, [table])[:, 0]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -500, 500))))], names=[*rows.schema.names, "quality_score"])

    rows = documents.drop("quality_score")
    return rows.mapInArrow(score, rows.select("*", F.lit(0.0).alias("quality_score")).schema)


def held_out() -> Column:
    """Documents never learned from: a third of all, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, spark.read.parquet(f"{root}/labels.parquet"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


ship_by_value(__name__)
