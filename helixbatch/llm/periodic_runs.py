"""Finds stretches of text that repeat the same words over and over.

A run is a stretch in which words `period` places apart are identical.  Runs
are found by matching the text with itself:

1. The suffixes that start at each word are sorted by doubling.  Every round
   also tells which blocks of 8, 16, 32, ... words are equal: they lie next to
   each other among the sorted suffixes.
2. A wavelet matrix over the places of the sorted suffixes answers where a
   block occurs next from any place on.  Each block of the grid asks for its
   occurrences in the neighbouring window.
3. Occurrences in so short a window form an arithmetic progression.  One or
   two are candidate periods themselves; a longer progression means that the
   block is periodic, and the candidates follow from where its stretch and the
   neighbouring one begin and end.
4. Each candidate is extended both ways as far as its words agree.

Work is close to linear in the text, also where one word fills all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.text_arrays import NOT_WHITE, SpanHashes, mix, owners, text_slices, word_spans

#: A run has at least so many words and so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: The shortest blocks have 2**3 words, so that one lies in the first part of any run.
FIRST_LEVEL = 3
RUNS = "array<struct<start:long,length:long,period:long>>"


def block_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each level k, every place's rank by its next 2**k words; equal blocks have equal ranks.

    A rank counts the suffixes that sort before the block, so the suffixes that
    begin with a block stand from its rank on.  The last level has no equals.
    """
    order = np.argsort(words, kind="stable")
    changed = np.append(True, words[order[1:]] != words[order[:-1]])[: len(words)]
    rank = np.empty(len(words), np.int64)
    rank[order] = np.flatnonzero(changed)[np.cumsum(changed) - 1]
    levels, size = [rank], 1
    while True:
        shared = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
        if not len(shared):
            return levels
        after = np.where(shared + size < len(rank), rank[np.minimum(shared + size, len(rank) - 1)] + 1, 0)
        key = rank[shared] * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        group = rank[shared]
        first = np.searchsorted(group, group)
        same = np.searchsorted(key, key)
        rank = rank.copy()
        rank[shared] = group + same - first
        levels.append(rank)
        size *= 2


class Successors:
    """A wavelet matrix: counts and order statistics of any range of an array of numbers below 2**bits."""

    def __init__(self, values: np.ndarray, bits: int):
        self.planes = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.planes.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in [left, right) are below the limit."""
        count = np.zeros(len(left), np.int64)
        for bit, zeros in self.planes:
            one = (limit >> bit) & 1 == 1
            low, high = zeros[left], zeros[right]
            count += np.where(one, high - low, 0)
            left, right = np.where(one, zeros[-1] + left - low, low), np.where(one, zeros[-1] + right - high, high)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """The smallest value in [left, right) after skipping so many smaller ones."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros in self.planes:
            low, high = zeros[left], zeros[right]
            one = skip >= high - low
            skip = np.where(one, skip - (high - low), skip)
            value |= one.astype(np.int64) << bit
            left, right = np.where(one, zeros[-1] + left - low, low), np.where(one, zeros[-1] + right - high, high)
        return value


def agree_after(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from a on equal those from b on, for different places."""
    n, total = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + total, b + total
        fits = np.maximum(x, y) + (1 << k) <= n
        total += np.where(fits & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)]), 1 << k, 0)
    return total


def agree_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before a equal those before b, for different places."""
    total = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a - total - (1 << k), b - total - (1 << k)
        total += np.where((np.minimum(x, y) >= 0) & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)]), 1 << k, 0)
    return total


def candidate_periods(levels: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and the periods that a run around them may have."""
    n = len(levels[0])
    if len(levels) <= FIRST_LEVEL:
        return
    # suffixes whose first block occurs once can't answer any query
    shared = np.bincount(levels[FIRST_LEVEL], minlength=n)[levels[FIRST_LEVEL]] > 1
    suffixes = np.argsort(levels[-1])
    held = np.concatenate([[0], np.cumsum(shared[suffixes])])
    index = Successors(suffixes[shared[suffixes]], n.bit_length())
    for k in range(FIRST_LEVEL, len(levels)):
        size, rank = 1 << k, levels[k]
        counts = np.bincount(rank, minlength=n)
        blocks = np.arange(0, n - size + 1, size)
        blocks = blocks[counts[rank[blocks]] > 1]
        left, right = held[rank[blocks]], held[rank[blocks] + counts[rank[blocks]]]
        for begin in ([1, size] if k == FIRST_LEVEL else [size]):
            end = size if begin == 1 else 2 * size
            skip = index.below(left, right, np.minimum(blocks + begin, n))
            found = index.below(left, right, np.minimum(blocks + end, n)) - skip
            some = found > 0
            at, many = blocks[some], found[some]
            first = index.smallest(left[some], right[some], skip[some])
            last = index.smallest(left[some], right[some], skip[some] + many - 1)
            yield at, first - at
            yield at, last - at
            row = many > 2
            at, first, step = at[row], first[row], (last - first)[row] // (many[row] - 1)
            here, there = agree_before(levels, at, at + step), agree_before(levels, first, first + step)
            yield at, (first - there) - (at - here)
            here, there = agree_after(levels, at, at + step), agree_after(levels, first, first + step)
            yield at, (first + there) - (at + here)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Start, length and smallest period of every longest run, by start and period."""
    levels = block_ranks(words)
    found = [np.zeros((0, 3), np.int64)]
    for at, period in candidate_periods(levels):
        good = (period > 0) & (at + period < len(words))
        at, period = at[good], period[good]
        start = at - agree_before(levels, at, at + period)
        length = at + period + agree_after(levels, at, at + period) - start
        good = length >= np.maximum(min_words, min_periods * period)
        found.append(np.column_stack([start, length, period])[good])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def collapsed_text(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, own: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    out = np.where(NOT_WHITE[data], data, np.uint8(0x20))
    taken = np.zeros(len(data) + 1, np.int8)
    np.add.at(taken, starts[kept], 1)
    np.add.at(taken, ends[kept], -1)
    taken = np.cumsum(taken[:-1], dtype=np.int8) > 0
    followed = own[kept][1:] == own[kept][:-1]
    taken[ends[kept][:-1][followed]] = True  # the white space after a word that another one follows
    lengths = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return pa.Array.from_buffers(pa.large_utf8(), len(offsets) - 1, [None, pa.py_buffer(lengths.astype(np.int64)), pa.py_buffer(out[taken])]).cast(pa.utf8())


def with_runs(documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """`documents` with n_words, the runs of each text, and its text without the repeats.

    Words are what white space separates.  `runs` holds start (word number from
    0), length and smallest period of every run that can't be extended, by start
    and period.  `collapsed` has each run's first period only, and one space
    between words.  Columns of these names are replaced, others kept.  A null or
    blank text has no words, no runs and an empty `collapsed`.  `min_words` is
    at least 24 and `min_periods` at least 3: shorter runs could be missed.
    """
    if min_words < MIN_WORDS or min_periods < MIN_PERIODS:
        raise ValueError(f"runs of under {MIN_WORDS} words or {MIN_PERIODS} periods are not searched for")
    documents = documents.drop("n_words", "runs", "collapsed")
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            starts, ends, bounds = word_spans(data, offsets, NOT_WHITE)
            own = owners(bounds)
            # a word is told apart from the same word of another text, so no run crosses two texts
            words = mix(SpanHashes(data).of(starts, ends) + mix(own.astype(np.uint64)))
            runs = find_runs(words, min_words, min_periods)
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
            places = runs[:, 0] - bounds[own[runs[:, 0]]] if len(runs) else runs[:, 0]
            items = pa.StructArray.from_arrays([pa.array(places), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(run))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], bounds), pa.int32()), items)
            added = [pa.array(np.diff(bounds)), lists, collapsed_text(data, offsets, starts, ends, own, kept)]
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "n_words", "runs", "collapsed"])

    shape = documents.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    return documents.mapInArrow(search, shape)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    found = with_runs(documents.select("doc_id", "text")).drop("text")
    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda top, r: F.when(top.isNull() | (r["length"] * top["period"] > top["length"] * r["period"]), r).otherwise(top))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


ship_by_value(__name__)
