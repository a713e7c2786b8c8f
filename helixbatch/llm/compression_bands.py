"""Quality rules from how well a text compresses.

Repetitive text compresses far better than prose, random characters far worse.
The ratio of compressed to plain bytes is taken for the whole document and for
each fixed chunk of it, so that a bad passage in a long good document shows.
Short texts compress worse, so the accepted band depends on the length.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.text_arrays import NOT_WHITE, SpanHashes, mix, owners, run_hashes, segment_sums, text_slices, word_spans

#: From so many bytes on, the lowest and highest accepted ratio.  The highest lies above all good English, German,
#: French and Spanish prose of that length, and below random text where the two differ: base64 from 160 bytes on,
#: lower-case letters and digits from 640, letters alone from 1024.  Shorter ones compress like prose.
#: The lowest is 0.55 of the least ratio of good prose: lists, verse and contracts repeat more than prose, yet texts of
#: 1 KB and more that say one sentence again and again, with other names each time, lie below it.
BANDS = (
    (0, 0.0, 9.9),
    (128, 0.34, 1.0),
    (160, 0.32, 0.95),
    (192, 0.32, 0.905),
    (256, 0.32, 0.84),
    (384, 0.30, 0.78),
    (512, 0.30, 0.73),
    (640, 0.29, 0.69),
    (768, 0.28, 0.67),
    (1024, 0.27, 0.61),
    (1280, 0.25, 0.59),
    (2048, 0.25, 0.565),
    (4096, 0.23, 0.55),
    (8192, 0.22, 0.53),
    (32768, 0.20, 0.53),
)
CHUNK_BYTES = 4096
#: The largest accepted share of a document's chunks that lie outside the band of their length.
BAD_CHUNKS = 0.25
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "ratio": "double", "n_chunks": "long", "n_bad_chunks": "long"}


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def text_measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, characters, symbols, repeated lines and repeated words of each text."""
    starts, ends, bounds = word_spans(data, offsets, NOT_WHITE)
    hashes = SpanHashes(data)
    n_words = np.diff(bounds)
    # lines: cut at every newline and at the ends of the texts
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_text = np.sort(np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1]), kind="stable")
    line_ends = np.append(line_starts[1:] - 1, len(data))
    last = np.append(line_text[1:] != line_text[:-1], True)
    line_ends[last] = offsets[1:]
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    at, to, own = line_starts[filled], line_ends[filled], line_text[filled]
    _, firsts = np.unique(mix(hashes.of(at, to) + own.astype(np.uint64)), return_index=True)
    dup_lines = np.bincount(own, minlength=len(n_words)) - np.bincount(own[firsts], minlength=len(n_words))
    # windows of eight words, those across two texts left out
    own = owners(bounds)
    windows = run_hashes(hashes.of(starts, ends), 8)
    inside = np.flatnonzero(own[: len(windows)] == own[7:]) if len(windows) else np.zeros(0, np.int64)
    twice = inside[repeated(mix(windows[inside] + own[inside].astype(np.uint64)))]
    covered = np.zeros(len(own) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + 8, -1)
    return {
        "n_words": n_words,
        "word_chars": segment_sums(NOT_WHITE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": segment_sums(SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": segment_sums(np.cumsum(covered[:-1]) > 0, bounds),
    }


def outside(length: int, ratio: float, bands: tuple[tuple[int, float, float], ...]) -> bool:
    """Whether a ratio lies outside the band for texts of this length."""
    low, high = next((low, high) for least, low, high in reversed(bands) if length >= least)
    return not low <= ratio <= high


def with_compression(documents: DataFrame, bands: tuple[tuple[int, float, float], ...] = BANDS, chunk_bytes: int = CHUNK_BYTES, bad_chunks: float = BAD_CHUNKS) -> DataFrame:
    """`documents` with text counts, compression ratios and the verdict `compression_ok`.

    Needs a column text; other columns are kept, and those named like a result
    are replaced.  A chunk is `chunk_bytes` of the text; a shorter rest counts
    as a chunk with the band of its own length.  A null or empty text has zero
    counts, ratio 1 and no chunks, and is accepted by this rule.
    """
    documents = documents.drop(*MEASURES, "compression_ok")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        press = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
        for rows, data, offsets in text_slices(batches):
            found = text_measures(data, offsets)
            ratios, chunks, bad, good = [], [], [], []
            plain = memoryview(np.ascontiguousarray(data))
            for start, end in itertools.pairwise(offsets.tolist()):
                n = end - start
                ratio = len(press.compress(plain[start:end])) / n if n else 1.0
                parts = [min(chunk_bytes, end - at) for at in range(start, end, chunk_bytes)]
                wrong = outside(n, ratio, bands) if len(parts) < 2 else sum(outside(k, len(press.compress(plain[start + i * chunk_bytes : start + i * chunk_bytes + k])) / k, bands) for i, k in enumerate(parts))
                ratios.append(ratio)
                chunks.append(len(parts))
                bad.append(int(wrong))
                good.append(not outside(n, ratio, bands) and wrong <= bad_chunks * len(parts))
            found |= {"ratio": np.array(ratios), "n_chunks": np.array(chunks), "n_bad_chunks": np.array(bad)}
            yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(found[k], pa.float64() if kind == "double" else pa.int64()) for k, kind in MEASURES.items()), pa.array(good)], names=[*rows.schema.names, *MEASURES, "compression_ok"])

    return documents.mapInArrow(measure, documents.select("*", *(F.lit(0).cast(kind).alias(k) for k, kind in MEASURES.items()), F.lit(True).alias("compression_ok")).schema)


def compression_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, whether it fails the basic rules, and whether it is kept.

    The basic rules reject texts of under 20 words and those in which over 30 %
    of the words lie in repeated eight-word windows.
    """
    measured = with_compression(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).drop("text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("compression_ok")).alias("kept"), "ratio", "n_chunks", "n_bad_chunks")


ship_by_value(__name__)
