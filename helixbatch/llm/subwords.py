"""Hashed word and character n-gram features, and bounded training samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.text_arrays import BYTE_VALUES, LETTERS, LOWER_VALUES, NOT_WHITE, SpanHashes, mix, owners, segment_sums, text_slices, word_spans

BITS = 17
GRAMS = (3, 5)


def feature_groups(data: np.ndarray, offsets: np.ndarray, bits: int = BITS, plain: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of each text as (bucket numbers, n + 1 bounds of the texts), one pair for each kind.

    Kinds: words, pairs of neighbouring words, and runs of 3 and 5 characters
    inside a word.  A pair's bucket comes from the difference of the two
    words, so every immediate repetition falls into the same bucket.  Words are
    what lies between white space; if `plain`, letters and digits without case.
    """
    shift = np.uint64(64 - bits)
    starts, ends, bounds = word_spans(data, offsets, LETTERS if plain else NOT_WHITE)
    hashes = SpanHashes(data, LOWER_VALUES if plain else BYTE_VALUES)
    words = hashes.of(starts, ends)
    out = [((mix(words) >> shift).astype(np.int32), bounds)]
    first = np.ones(len(words), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = False
    pairs = np.flatnonzero(first)
    out.append(((mix((words[pairs] - words[pairs - 1]) ^ np.uint64(0x5BD1)) >> shift).astype(np.int32), np.searchsorted(pairs, bounds)))
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    edges = np.append(chars, len(data))
    word_end = np.zeros(len(data) + 1, np.int64)
    word_end[starts] = ends
    np.maximum.accumulate(word_end, out=word_end)
    for n in GRAMS:
        at, to = edges[: max(0, len(edges) - n)], edges[n:]
        fits = to <= word_end[at]
        at, to = at[fits], to[fits]
        out.append(((mix(hashes.of(at, to) + np.uint64(n)) >> shift).astype(np.int32), np.searchsorted(at, offsets)))
    return out


def bucket_shares(data: np.ndarray, offsets: np.ndarray, bits: int = BITS, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct buckets of each text: bucket numbers, their shares, and n + 1 bounds.

    Each kind of feature makes up an equal part of the whole, so the many
    character runs do not drown the words.
    """
    keys, shares = [], []
    groups = feature_groups(data, offsets, bits, plain)
    for buckets, bounds in groups:
        own = owners(bounds)
        keys.append((own << bits) | buckets)
        shares.append(1 / (len(groups) * np.diff(bounds)[own]))
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    shares = np.bincount(at, np.concatenate(shares), len(keys)).astype(np.float32)
    return (keys & ((1 << bits) - 1)).astype(np.int32), shares, np.searchsorted(keys >> bits, np.arange(len(offsets)))


def linear_scores(data: np.ndarray, offsets: np.ndarray, tables: np.ndarray, bits: int = BITS) -> np.ndarray:
    """For each text and table, the average of the table's values over the text's features."""
    groups = feature_groups(data, offsets, bits)
    out = np.zeros((len(offsets) - 1, len(tables)))
    for buckets, bounds in groups:
        for k, table in enumerate(tables):
            out[:, k] += segment_sums(table[buckets], bounds) / np.maximum(1, len(groups) * np.diff(bounds))
    return out


def training_rows(documents: DataFrame, labels: DataFrame, marks: list[str], usable: Column, most: int, plain: bool = False) -> DataFrame:
    """At most `most` labelled documents with their features: marks, buckets, shares.

    The sample is drawn by a hash of doc_id from the labels whose documents
    exist, so it is the same in every run.  It is small by construction and therefore broadcast; documents
    are not shuffled.  Rows without a mark are left out.
    """
    labels = labels.where(usable).dropna(subset=["doc_id", *marks]).join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = labels.groupBy("doc_id").agg(*(F.max(m).cast("int").alias(m) for m in marks))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            buckets, shares, bounds = bucket_shares(data, offsets, plain=plain)
            bounds = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(m) for m in ("doc_id", *marks)), pa.ListArray.from_arrays(bounds, pa.array(buckets)), pa.ListArray.from_arrays(bounds, pa.array(shares))],
                names=["doc_id", *marks, "buckets", "shares"],
            )

    return rows.mapInArrow(features, "doc_id long, " + "".join(f"{m} int, " for m in marks) + "buckets array<int>, shares array<float>")


def collected(rows: DataFrame, marks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A training sample on the driver, in doc_id order: marks (a column each), buckets, shares, bounds."""
    table = rows.orderBy("doc_id").toArrow()
    if not table.num_rows:
        return np.zeros((0, len(marks)), np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(1, np.int64)
    buckets, shares = table["buckets"].combine_chunks(), table["shares"].combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(buckets.value_lengths().to_numpy())]).astype(np.int64)
    return np.column_stack([table[m].to_numpy() for m in marks]), buckets.flatten().to_numpy(), shares.flatten().to_numpy(), bounds


ship_by_value(__name__)
