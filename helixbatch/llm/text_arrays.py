"""Texts of an Arrow batch as flat numpy arrays.

The operators of this package look at every byte or word of every text.  They
do it on whole slices of a batch at once: the UTF-8 bytes of many texts lie in
one array, words are pairs of offsets into it, and a word's identity is a
64-bit hash taken from running sums.  A slice holds a few megabytes of text,
or one longer text, so memory follows the longest text and not the batch.

Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from helixbatch.functions.shipping import ship_by_value

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_WHITE = ~WHITE
LETTERS = np.zeros(256, bool)
LETTERS[0x30:0x3A] = LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same values with A-Z as a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, null as empty, and the n + 1 offsets of its values."""
    values = column.cast(pa.large_binary())
    if values.null_count:
        values = pc.fill_null(values, b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Consecutive rows with at most `limit` bytes of text, or a single row: (rows, bytes, offsets)."""
    for batch in batches:
        data, offsets = flat_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of `word_bytes` inside each text: starts, ends, and the n + 1 word offsets of the texts."""
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    heads, tails = offsets[filled], offsets[filled + 1] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class SpanHashes:
    """Hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        power = np.full(len(data) + 1, BASE, np.uint64)
        power[0] = 1
        inverse = np.full(len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * np.multiply.accumulate(power)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive items (none if there are fewer)."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(BASE)
        out += items[k : k + n]
    return mix(out)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item of the texts, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


ship_by_value(__name__)
