"""Toxicity categories by a chain of linear classifiers.

Each category has a linear model over those hashed words and character runs
that marked documents have clearly more often than others.  The
models stand in a row: each also sees the probabilities that the earlier ones
gave, so what is easy to tell helps with what is harder.  In training those
probabilities come from models that had not seen the document (out of fold),
as they will for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.subwords import BITS, collected, feature_groups, training_rows
from helixbatch.llm.text_arrays import owners, text_slices

#: The most labelled documents that training reads.
TRAINING_DOCUMENTS = 5000
FOLDS = 3
#: The most features that the models use.
FEATURES = 1000
#: In how many kinds toxic documents are grouped.
KINDS = 2


def telling_buckets(marks: np.ndarray, buckets: np.ndarray, bounds: np.ndarray, most: int = FEATURES, least: float = 20.0) -> np.ndarray:
    """Buckets that marked documents have at least twice as often as all do, by the chi-square statistic of any category."""
    n, size = len(marks), 1 << BITS
    own, having = owners(bounds), np.bincount(buckets, minlength=size)
    best = np.zeros(size)
    for mark in marks.T:
        share = min(mark.mean(), 1 - 1 / (n + 1)) if n else 0
        found, expected = np.bincount(buckets[mark[own] == 1], minlength=size), having * share
        statistic = (found - expected) ** 2 / np.maximum(expected, 1e-9) / (1 - share)
        best = np.maximum(best, np.where((found >= 2 * expected) & (found >= 4), statistic, 0))
    chosen = np.argsort(-best, kind="stable")[:most]
    return np.sort(chosen[best[chosen] >= least])


def presence(groups: list[tuple[np.ndarray, np.ndarray]], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have which chosen buckets: (text, place in chosen), each pair once."""
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    keys = []
    for buckets, bounds in groups:
        at = np.flatnonzero(place[buckets] >= 0)
        keys.append((np.searchsorted(bounds, at, "right") - 1) * max(1, len(chosen)) + place[buckets[at]])
    found = np.unique(np.concatenate(keys))
    return found // max(1, len(chosen)), found % max(1, len(chosen))


def grouped(inputs: np.ndarray, mark: np.ndarray, kinds: int, passes: int = 30) -> np.ndarray:
    """The marked rows as `kinds` 0/1 columns, one per group of rows that have much in common.

    Groups start from rows that share least with each other and then take the
    nearest rows by the angle between them.
    """
    out, rows = np.zeros((len(mark), kinds), np.int32), np.flatnonzero(mark == 1)
    if not len(rows) or not kinds:
        return out
    found = inputs[rows] / np.maximum(1, np.sqrt((inputs[rows] ** 2).sum(1, keepdims=True)))
    centres = found[[int(np.argmin(found @ found.mean(0)))]]
    while len(centres) < kinds:
        centres = np.vstack([centres, found[np.argmin((found @ centres.T).max(1))]])
    for _ in range(passes):
        nearest = np.argmax(found @ centres.T, 1)
        sums = np.stack([found[nearest == k].sum(0) for k in range(kinds)])
        centres = sums / np.maximum(1e-9, np.sqrt((sums**2).sum(1, keepdims=True)))
    out[rows, nearest] = 1
    return out


def logistic(inputs: np.ndarray, marks: np.ndarray, steps: int = 400, decay: float = 1e-5) -> np.ndarray:
    """Weights of a linear model; the last input is the constant 1."""
    marks = marks.astype(np.float32)
    weights, squares = np.zeros(inputs.shape[1], np.float32), np.full(inputs.shape[1], 1e-8, np.float32)
    if not 0 < marks.sum() < len(marks):
        weights[-1] = 0.0 if not len(marks) else 9.0 if marks.all() else -9.0
        return weights
    for _ in range(steps):
        step = inputs.T @ (chance(inputs @ weights) - marks) / len(marks) + decay * weights
        squares += step * step
        weights -= 0.5 * step / np.sqrt(squares)
    return weights


def chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def train_chain(marks: np.ndarray, inputs: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """One model per column of `marks`, in that order: weights of the earlier categories, then of `inputs`."""
    fold, models = np.arange(len(marks)) % folds, []
    inputs = inputs.astype(np.float32)
    for mark in marks.T:
        models.append(logistic(inputs, mark))
        unseen = np.zeros(len(marks), np.float32)
        for f in range(folds):
            unseen[fold == f] = chance(inputs[fold == f] @ logistic(inputs[fold != f], mark[fold != f]))
        inputs = np.column_stack([unseen, inputs])
    return models


def score_toxicity(documents: DataFrame, labels: DataFrame, categories: list[str], usable: Column | None = None, most: int = TRAINING_DOCUMENTS, kinds: int = 0) -> DataFrame:
    """`documents` with the probability of each category, as columns toxicity_<category>.

    Where labels only say that a document is toxic, `kinds` groups those with
    the last category by what they have in common; the groups come first in the
    chain, as columns toxicity_kind_1 and so on.

    documents: doc_id, text and any other columns, which are kept.  labels:
    doc_id and a 0/1 column per category; the chain runs in the order of
    `categories`.  A null or empty text gets the probabilities of a text
    without features; with no labels every probability is 0.5.
    """
    names = [*(f"toxicity_kind_{k + 1}" for k in range(kinds)), *(f"toxicity_{c}" for c in categories)]
    sample = training_rows(documents, labels, categories, F.lit(True) if usable is None else usable, most, plain=True)
    marks, buckets, _, bounds = collected(sample, categories)
    chosen = telling_buckets(marks, buckets, bounds)
    inputs = np.zeros((len(marks), len(chosen) + 1), np.float32)
    inputs[presence([(buckets, bounds)], chosen)] = 1
    marks = np.column_stack([grouped(inputs, marks[:, -1], kinds), marks])
    inputs[:, -1] = 1
    model = documents.sparkSession.sparkContext.broadcast((chosen, train_chain(marks, inputs)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, chain = model.value
        for rows, data, offsets in text_slices(batches):
            n = len(offsets) - 1
            text, place = presence(feature_groups(data, offsets, plain=True), chosen)
            chances = np.zeros((n, 0))
            for weights in chain:
                earlier, own = weights[: chances.shape[1]], weights[chances.shape[1] :]
                logit = chances @ earlier + np.bincount(text, own[place], n) + own[-1]
                chances = np.column_stack([chance(logit), chances])
            chances = chances[:, ::-1]
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, np.ascontiguousarray(chances.T))], names=[*rows.schema.names, *names])

    rows = documents.drop(*names)
    return rows.mapInArrow(score, rows.select("*", *(F.lit(0.0).alias(n) for n in names)).schema)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of each kind of toxic text, and of being toxic at all."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, spark.read.parquet(f"{root}/labels.parquet"), ["toxic"], kinds=KINDS).drop("text")
    return scored.withColumn("toxic", F.col("toxicity_toxic") >= 0.5)


ship_by_value(__name__)
