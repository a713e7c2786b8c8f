"""Packing documents into training sequences of equal cost.

A sequence costs time in proportion to its tokens and, for attention inside
each document, to the square of each document's length.  Documents of a group
are placed in descending length, each in the cheapest sequence that has room.
A document that fits nowhere whole is cut, so only a group's last sequence is
not full.  Groups are formed where the documents lie; nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.text_arrays import text_slices
from helixbatch.llm.token_ids import worker_encoder

SEQUENCE_TOKENS = 4096
#: Documents are packed together in groups of at least so many tokens.
GROUP_TOKENS = 1 << 21
PIECE_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, cost double"


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS, quadratic: float = 1 / SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths into as few sequences as their tokens need.

    A piece of n tokens costs n + quadratic * n * n.  Returns pieces as
    (document, start in it, length, sequence, offset there); offsets are
    gapless.  Documents longer than a sequence first fill whole sequences.
    """
    out, full = [], 0
    rests = lengths % size
    for k in np.flatnonzero(lengths >= size).tolist():
        for start in range(0, int(lengths[k] - rests[k]), size):
            out.append((k, start, size, full, 0))
            full += 1
    room = np.full(-(-int(rests.sum()) // size), size, np.int64)
    if len(room):
        room[-1] = int(rests.sum()) - size * (len(room) - 1)
    space, cost = room.copy(), np.zeros(len(room))
    for k in np.argsort(-rests, kind="stable").tolist():
        start, left = int(lengths[k] - rests[k]), int(rests[k])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            n = min(left, int(room[at]))
            out.append((k, start, n, full + at, int(space[at] - room[at])))
            room[at] -= n
            cost[at] += n + quadratic * n * n
            start, left = start + n, left - n
    return out


def pack_documents(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it lies in which sequence, its ids and their checksum.

    documents: doc_id and text; other columns are not used.  Each text is
    followed by the end id, so a null or empty text is one token.  Repeated
    rows are packed each for itself.  With a last sequence per group, padding
    is below size / group_tokens of all tokens in large inputs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made = worker_encoder(vocabulary), TaskContext.get().partitionId() << 32
        names, ids, lengths, held = [], [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal made
            docs, tokens, sizes = np.concatenate(names), np.concatenate(ids), np.concatenate(lengths)
            begins = np.cumsum(sizes) - sizes
            k, start, n, sequence, offset = np.array(pack(sizes, size), np.int64).reshape(-1, 5).T
            first = begins[k] + start
            plain = memoryview(tokens.astype("<u4")).cast("B")
            sums = [zlib.crc32(plain[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + n).tolist(), strict=True)]
            columns = [pa.array(docs.take(k)), *map(pa.array, (start, n, np.array(sums, np.int64), sizes[k], made + sequence, offset, n + n * n / size))]
            if with_ids:
                at = np.cumsum(n)
                taken = tokens[np.arange(at[-1]) + np.repeat(first - at + n, n)].astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, at), pa.int32()), pa.array(taken)))
            made += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in shape.split(", ")])

        for rows, _, _ in text_slices(batches):
            found, bounds = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
            names.append(np.array(rows.column("doc_id").to_pylist(), object))
            ids.append(found)
            lengths.append(np.diff(bounds))
            held += len(found)
            if held >= group_tokens:
                yield packed()
                names, ids, lengths, held = [], [], [], 0
        if held:
            yield packed()

    shape = PIECE_COLUMNS + (", ids array<int>" if with_ids else "")
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, shape)


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(documents, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)


ship_by_value(__name__)
