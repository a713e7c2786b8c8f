"""Token ids of a corpus in wavelet matrices, one compressed file per shard.

A wavelet matrix keeps the ids as bit planes, highest bit first.  After each
plane the ids with a 0 there move to the front and those with a 1 behind them,
in their order.  With counts of the bits before each place, one file answers
what the id at a place is, how often an id occurs in a stretch, and where it
occurs for the k-th time, without unpacking the ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.shared_files import read_file, spread, write_file
from helixbatch.llm.text_arrays import text_slices
from helixbatch.llm.token_ids import worker_encoder
from helixbatch.session import materialise, work_path

MAGIC = b"WVTOKEN2"
#: A shard is closed once it has so many tokens.
SHARD_TOKENS = 1 << 22
#: Ranks are stored for every 512 bits of a plane, a sixteenth of its size.
BLOCK_BYTES = 64


def block_ranks(plane: np.ndarray) -> np.ndarray:
    """Ones before each block of a plane, and in all of it."""
    counts = np.bitwise_count(np.append(plane, np.zeros(-len(plane) % BLOCK_BYTES, np.uint8))).reshape(-1, BLOCK_BYTES)
    return np.append(0, np.cumsum(counts.sum(axis=1, dtype=np.int64))).astype("<u4")


class WaveletMatrix:
    """Bit planes over n ids, highest bit first, with rank and select."""

    def __init__(self, planes: list[np.ndarray], n: int, ranks: list[np.ndarray] | None = None):
        self.planes, self.n = planes, n
        self.ranks = ranks or [block_ranks(p) for p in planes]
        self.zeros = [n - int(r[-1]) for r in self.ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, rest = [], ids
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = ((rest >> np.uint32(bit)) & np.uint32(1)).astype(bool)
            planes.append(np.packbits(ones))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """All ids, by undoing the moves from the last plane up."""
        out = np.zeros(self.n, np.uint32)
        for depth, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.n).view(bool)
            before = np.empty_like(out)
            before[~ones] = out[:zeros]
            before[ones] = out[zeros:] | np.uint32(1 << depth)
            out = before
        return out

    def rank(self, depth: int, at: int) -> int:
        """Ones before a place in a plane."""
        whole, rest = divmod(at, 8)
        block = whole // BLOCK_BYTES
        ones = int(self.ranks[depth][block]) + int(np.bitwise_count(self.planes[depth][block * BLOCK_BYTES : whole]).sum())
        return ones + (int(self.planes[depth][whole] >> (8 - rest)).bit_count() if rest else 0)

    def access(self, at: int) -> int:
        """The id at a place."""
        out = 0
        for depth, zeros in enumerate(self.zeros):
            one = (int(self.planes[depth][at >> 3]) >> (7 - (at & 7))) & 1
            ones = self.rank(depth, at)
            at, out = (zeros + ones if one else at - ones), 2 * out + one
        return out

    def stretch(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id between two places lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for depth, zeros in enumerate(self.zeros):
            a, b = self.rank(depth, start), self.rank(depth, end)
            start, end = (zeros + a, zeros + b) if (token >> (len(self.planes) - 1 - depth)) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from place `start` up to `end`."""
        a, b = self.stretch(token, start, self.n if end is None else end)
        return b - a

    def find(self, token: int, k: int) -> int:
        """The place where an id occurs for the k-th time, from 0; IndexError if it does not."""
        first, end = self.stretch(token, 0, self.n)
        if not 0 <= k < end - first:
            raise IndexError(k)
        at = first + k
        for depth in reversed(range(len(self.planes))):
            one = (token >> (len(self.planes) - 1 - depth)) & 1
            wanted = at - self.zeros[depth] if one else at
            low, high = 0, self.n
            while low < high:  # the place with `wanted` equal bits before it
                middle = (low + high) // 2
                ones = self.rank(depth, middle + 1)
                if (ones if one else middle + 1 - ones) <= wanted:
                    low = middle + 1
                else:
                    high = middle
            at = low
        return at


def packed(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """A shard file: a header with the sizes, then zstandard frames of doc ids, document lengths, each plane and each plane's ranks."""
    import zstandard

    press = zstandard.ZstdCompressor(level=3).compress
    matrix = WaveletMatrix.of(ids)
    frames = [press(np.diff(doc_ids, prepend=0).astype("<i8").tobytes()), press(lengths.astype("<i8").tobytes()), *(press(p.tobytes()) for p in (*matrix.planes, *matrix.ranks))]
    return [MAGIC, struct.pack("<QQI", len(ids), len(doc_ids), len(frames)), struct.pack(f"<{len(frames)}Q", *map(len, frames)), *frames]


def unpacked(file: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The matrix, doc ids and document lengths of a shard file."""
    import zstandard

    n, _, count = struct.unpack_from("<QQI", file, len(MAGIC))
    if file[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token shard")
    at = len(MAGIC) + 20
    sizes = struct.unpack_from(f"<{count}Q", file, at)
    at += 8 * count
    frames = []
    for size in sizes:
        frames.append(zstandard.ZstdDecompressor().decompress(file[at : at + size]))
        at += size
    depth = (len(frames) - 2) // 2
    planes, ranks = [np.frombuffer(f, np.uint8) for f in frames[2 : 2 + depth]], [np.frombuffer(f, "<u4") for f in frames[2 + depth :]]
    return WaveletMatrix(planes, n, ranks), np.cumsum(np.frombuffer(frames[0], "<i8")), np.frombuffer(frames[1], "<i8")


def write_token_shards(documents: DataFrame, folder: str, vocabulary: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write all documents' ids in ascending doc_id order; return one row per shard.

    Every text is followed by the end id; a null or empty text is the end id
    alone.  Rows without doc_id are left out.  Repeated doc_ids lie side by
    side, ordered by text.  Returned: shard (its place in the order), file,
    tokens, documents, start (tokens of all shards before it).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, made = worker_encoder(vocabulary), TaskContext.get().partitionId(), 0
        ids, names, lengths, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            file = f"tokens-{task:06d}-{made:05d}.wv"
            docs = np.concatenate(names)
            write_file(folder, file, packed(np.concatenate(ids), docs, np.concatenate(lengths)))
            return pa.RecordBatch.from_pydict({"shard": [(task << 24) + made], "file": [file], "tokens": [held], "documents": [len(docs)]})

        for rows, _, _ in text_slices(batches):
            found, bounds = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
            ids.append(found)
            names.append(rows.column("doc_id").to_numpy())
            lengths.append(np.diff(bounds))
            held += len(found)
            if held >= shard_tokens:
                yield shard()
                made += 1
                ids, names, lengths, held = [], [], [], 0
        if held:
            yield shard()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna(subset=["doc_id"])
    ordered = rows.repartitionByRange(F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    shards = materialise(ordered.mapInArrow(write, "shard long, file string, tokens long, documents long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Every document of the shard files: doc_id, start (tokens before it), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, doc_ids, lengths = unpacked(read_file(folder, row["file"]))
                ends = np.cumsum(lengths)
                plain = memoryview(matrix.ids().astype("<u4")).cast("B")
                sums = [zlib.crc32(plain[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "start": row["start"] + ends - lengths, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())})

    return spread(shards, "shard").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shards(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of all documents to shard files and read them back."""
    folder = work_path(spark, "tokens")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return read_token_shards(write_token_shards(documents, folder, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), folder)


ship_by_value(__name__)
