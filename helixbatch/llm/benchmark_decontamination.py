"""Finds benchmark passages in training documents with suffix arrays.

A few megabytes of documents at a time form a shard.  The shard's suffixes,
one from each word on, are sorted; every suffix of the benchmark is then
looked up by binary search, which gives all places where it occurs.  From each
place the match is followed as far as the two texts agree, so the longest
verbatim match of every document is known, and where it lies.

Only suffixes that can match are sorted: all words of a match are words of the
benchmark, so a suffix needs enough of those in a row.  Sorting looks at the
words that a window has; for longer matches the text itself is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.given_columns import set_aside
from helixbatch.llm.text_arrays import LETTERS, LOWER_VALUES, SpanHashes, flat_bytes, owners, text_slices, word_spans

WINDOW = 13
#: A document is contaminated if at least one word in so many lies in a benchmark window.
WORDS_PER_HIT = 20
#: The benchmark is searched in blocks of about so many bytes, each sent to all tasks.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 4 << 20
#: The columns that the search adds.
FOUND = {"n_words": "long", "n_hit": "long", "item_ids": "array<long>", "longest_match": "long", "longest_match_at": "long", "hits": "array<long>"}


class Queries(NamedTuple):
    """Benchmark suffixes of one block, ready for the search."""

    vocabulary: np.ndarray  # sorted hashes of the block's words
    codes: np.ndarray  # all items' words as places in the vocabulary from 1, with a 0 after each item
    starts: np.ndarray  # of each distinct window in codes
    lengths: np.ndarray  # of each distinct window
    items: np.ndarray  # item ids, grouped by window
    bounds: np.ndarray  # of each window's item ids
    suffixes: np.ndarray  # places in codes in the order of the text that follows
    first: np.ndarray  # of each window, where its suffixes begin there
    last: np.ndarray  # and end


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, LETTERS)
    return SpanHashes(data, LOWER_VALUES).of(starts, ends), bounds


def coded(hashes: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Words as places in the vocabulary from 1; others, and a place after each text, are 0."""
    out = np.zeros(len(hashes) + len(bounds) - 1, np.int64)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        out[np.arange(len(hashes)) + owners(bounds)] = np.where(vocabulary[at] == hashes, at + 1, 0)
    return out


def packed_words(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, window: int, bits: int, fill: int = 0) -> list[np.ndarray]:
    """The first `window` words from each start, several to a number; after `lengths` words comes `fill`."""
    per = 63 // bits
    padded = np.append(codes, np.zeros(window + per, np.int64))
    out = []
    for first in range(0, window, per):
        key = np.zeros(len(starts), np.int64)
        for k in range(first, first + per):
            key = (key << bits) | np.where(k < lengths, padded[starts + min(k, window)], fill)
        out.append(key)
    return out


def suffix_order(codes: np.ndarray, longest: int) -> np.ndarray:
    """All places in the order of the next `longest` words or more, by doubling."""
    rank, depth = np.unique(codes, return_inverse=True)[1].astype(np.int64), 1
    while depth <= longest and len(codes) and rank.max() < len(codes) - 1:
        after = np.append(rank[depth:] + 1, np.zeros(min(depth, len(rank)), np.int64))
        rank, depth = np.unique(rank * (len(codes) + 1) + after, return_inverse=True)[1].astype(np.int64), 2 * depth
    return np.argsort(rank, kind="stable")


def prepare(items: pa.Table, window: int) -> Queries:
    hashes, bounds = words_of(items["text"].combine_chunks())
    ids = items["item_id"].to_numpy()
    vocabulary = np.unique(hashes)
    codes = coded(hashes, bounds, vocabulary)
    sizes = np.diff(bounds)
    own = np.repeat(np.arange(len(sizes)), np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0))
    within = np.arange(len(own)) - np.searchsorted(own, own)
    starts, lengths = bounds[own] + own + within, np.minimum(sizes[own], window)
    keys = np.column_stack([lengths, *packed_words(codes, starts, lengths, window, len(vocabulary).bit_length() + 1)]) if len(own) else np.zeros((0, 1), np.int64)
    _, firsts, which = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    which = which.ravel()
    pairs = np.unique(np.column_stack([which, ids[own]]), axis=0)
    order = suffix_order(codes, int(sizes.max(initial=0)))
    window_at = np.full(len(codes), -1)
    window_at[starts] = which
    sorted_windows = window_at[order]
    first, last = np.full(len(firsts), len(order)), np.zeros(len(firsts), np.int64)
    held = np.flatnonzero(sorted_windows >= 0)
    np.minimum.at(first, sorted_windows[held], held)
    np.maximum.at(last, sorted_windows[held], held + 1)
    return Queries(vocabulary, codes, starts[firsts], lengths[firsts], pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(firsts) + 1)), order, first, last)


def bisect(suffixes: list[np.ndarray], keys: list[np.ndarray], right: bool) -> np.ndarray:
    """Where each key belongs among the sorted suffixes, before (or after) its equals."""
    low, high = np.zeros(len(keys[0]), np.int64), np.full(len(keys[0]), len(suffixes[0]), np.int64)
    while (low < high).any():
        middle = (low + high) // 2
        at = np.minimum(middle, len(suffixes[0]) - 1)
        below = np.full(len(at), right)
        for s, k in zip(reversed(suffixes), reversed(keys), strict=True):
            below = (s[at] < k) | ((s[at] == k) & below)
        below &= low < high
        low = np.where(below, middle + 1, low)
        high = np.where(below | (low >= high), high, middle)
    return low


def occurrences(codes: np.ndarray, queries: Queries, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places in the shard where a window occurs: start, window, words that match from there on."""
    nothing = np.zeros(0, np.int64)
    if not len(queries.starts):
        return nothing, nothing, nothing
    unknown = np.append(np.flatnonzero(codes == 0), len(codes))
    row = unknown[np.searchsorted(unknown, np.arange(len(codes)))] - np.arange(len(codes))
    places = np.flatnonzero(row >= queries.lengths.min())
    if not len(places):
        return nothing, nothing, nothing
    bits = len(queries.vocabulary).bit_length() + 1
    keys = packed_words(codes, places, row[places], window, bits)
    order = np.lexsort(keys[::-1])
    suffixes, places = [k[order] for k in keys], places[order]
    first = bisect(suffixes, packed_words(queries.codes, queries.starts, queries.lengths, window, bits), right=False)
    last = bisect(suffixes, packed_words(queries.codes, queries.starts, queries.lengths, window, bits, (1 << bits) - 1), right=True)
    counts = last - first
    which = np.repeat(np.arange(len(counts)), counts)
    found = places[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]]
    lengths = queries.lengths[which]
    # follow each match through the benchmark's suffixes that still agree with it
    going = np.flatnonzero(lengths == window)
    low, high = queries.first[which[going]], queries.last[which[going]]
    while len(going):
        here = found[going] + lengths[going]
        word = np.where(here < len(codes), codes[np.minimum(here, len(codes) - 1)], 0)
        low = next_words(queries, lengths[going], low, high, word)
        high = next_words(queries, lengths[going], low, high, word + 1)
        on = (word > 0) & (low < high)
        going, low, high = going[on], low[on], high[on]
        lengths[going] += 1
    return found, which, lengths


def next_words(queries: Queries, depth: np.ndarray, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The first of the suffixes low to high whose word at `depth` is not below `word`."""
    low, high = low.copy(), high.copy()
    while (low < high).any():
        middle = (low + high) // 2
        at = np.minimum(queries.suffixes[np.minimum(middle, len(queries.suffixes) - 1)] + depth, len(queries.codes) - 1)
        below = (queries.codes[at] < word) & (low < high)
        low, high = np.where(below, middle + 1, low), np.where(below | (low >= high), high, middle)
    return low


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Distinct items with an id, dealt by hash into blocks of about `block_bytes` of text."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // block_bytes) or 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k) for k in range(count)]


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`documents` with the benchmark passages found in them.

    Words are runs of letters and digits, a-z and A-Z alike.  A window is
    `window` consecutive words of an item, or a shorter item as a whole.
    Added columns: n_words, n_hit (words inside any occurrence of a window),
    item_ids (ascending items with an occurring window), longest_match (words)
    and longest_match_at (its first word in the document, from 0; null if
    there is none), hits (start and end word of each hit stretch, one after
    the other).  A null text has no words.  Items without id or text are left
    out; an item given twice counts once.
    """
    names = list(FOUND)
    documents = documents.drop(*names)
    shape = documents.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in FOUND.items())).schema
    context = documents.sparkSession.sparkContext
    for k, block in enumerate(benchmark_blocks(benchmark, block_bytes)):
        # sent as a plain tuple, which executors can read without this package
        sent = context.broadcast(tuple(prepare(block.toArrow().sort_by("item_id"), window)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent, again=k > 0) -> Iterator[pa.RecordBatch]:
            queries = Queries(*sent.value)
            for rows, data, offsets in text_slices(batches, limit=SHARD_BYTES):
                starts, ends, bounds = word_spans(data, offsets, LETTERS)
                codes = coded(SpanHashes(data, LOWER_VALUES).of(starts, ends), bounds, queries.vocabulary)
                found, which, lengths = occurrences(codes, queries, window)
                begins = bounds[:-1] + np.arange(len(bounds) - 1)  # of the documents in codes
                own = np.searchsorted(begins, found, "right") - 1
                covered = np.zeros(len(codes) + 1, np.int64)
                np.add.at(covered, found, 1)
                np.add.at(covered, found + queries.lengths[which], -1)
                before = rows.select(names).to_pylist() if again else None
                out: dict[str, list] = {n: [] for n in names}
                n_words = np.diff(bounds)
                touched = set(own.tolist())
                order = np.argsort(own, kind="stable")
                cuts = np.searchsorted(own[order], np.arange(len(n_words) + 1))
                covered = np.cumsum(covered[:-1]) > 0
                for d, n in enumerate(n_words.tolist()):
                    items, longest, at, hits = [], 0, None, []
                    if d in touched:
                        mine = order[cuts[d] : cuts[d + 1]]
                        items = np.unique(np.concatenate([queries.items[queries.bounds[w] : queries.bounds[w + 1]] for w in np.unique(which[mine])])).tolist()
                        best = mine[np.lexsort([found[mine], -lengths[mine]])[0]]
                        longest, at = int(lengths[best]), int(found[best] - begins[d])
                    hit = covered[begins[d] : begins[d] + n] if d in touched else None
                    if again and before[d]["hits"]:
                        hit = np.zeros(n, bool) if hit is None else hit
                        for a, b in zip(before[d]["hits"][::2], before[d]["hits"][1::2], strict=True):
                            hit[a:b] = True
                        items = sorted({*items, *before[d]["item_ids"]})
                        longest, at = max((longest, at), (before[d]["longest_match"], before[d]["longest_match_at"]), key=lambda x: x[0])
                    if hit is not None:
                        hits = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()
                    for name, value in zip(names, (n, 0 if hit is None else int(hit.sum()), items, longest, at, hits), strict=True):
                        out[name].append(value)
                kept = [(n, c) for n, c in zip(rows.schema.names, rows.columns, strict=True) if n not in names]
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([*(c for _, c in kept), *(pa.array(out[n], t) for n, t in zip(names, kinds, strict=True))], names=[*(n for n, _ in kept), *names])

        documents = documents.mapInArrow(search, shape)
    return documents


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`documents` without those of which a twentieth or more lies in benchmark windows."""
    rows, given = set_aside(documents, FOUND)
    return find_benchmark(rows, benchmark).where(~is_contaminated()).select(*given)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it lies in benchmark windows and in which items."""
    found = find_benchmark(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet")).drop("text")
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "longest_match", "longest_match_at")


ship_by_value(__name__)
