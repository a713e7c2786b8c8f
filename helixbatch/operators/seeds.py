"""Places by which reads and genome find each other, on either strand.

A place is a base with up to 15 bases on each side of it, two bits a base in
one number.  If its middle base is G or T, its reverse complement is taken, so
both strands give the same number.  Its middle 15 bases, or fewer for short
reads, are what reads and genome are joined on; the others tell at once
whether a hit can be a placement.  Places of long stretches also have the
numbers of the 93 bases on each side, so that in a genome full of similar
repeats few hits are left to be compared base by base.

Of every stretch of 32, 24 or 16 bases, those places count whose middle 15 bases
have the least hash.  Equal stretches choose equal places, so a read sends one
place per stretch and the genome a tenth of its places, and no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.sources.genome import chunk_windows

SIDE = 15
#: Bases of a stretch that reads and genome share, and how many of them they are joined on.
STRETCHES = {32: 15, 24: 15, 16: 15, 13: 13, 11: 11, 9: 9, 7: 7, 5: 5}
#: Bases on each side of a place that decide whether it is chosen: a stretch of 32 that ends or begins with its middle 15 bases.
MARGIN = 24
#: Stretches from this length on have further numbers on both sides, which follow each other without a gap.
WIDE = 24
FURTHER = (-3, -2, -1, 1, 2, 3)
#: The numbers right before and after a place's own.
NEXT = (FURTHER.index(-1), FURTHER.index(1))
STEP = 2 * SIDE + 1
REACH = max(FURTHER) * STEP + SIDE
#: Bases handled at a time, so few that their numbers stay in the processor's cache.
SLICE_BASES = 1 << 16
CODES = np.full(256, 4, np.uint8)
CODES[np.frombuffer(b"ACGT", np.uint8)] = np.arange(4)


def slices(batches: Iterator[pa.RecordBatch], column: str, margin: int = MARGIN) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the codes of their bases, `margin` others around each, and where each row's bases begin."""
    for batch in batches:
        texts = batch.column(column).to_pylist()
        sizes = np.array([len(s) for s in texts], np.int64)
        part = np.cumsum(sizes + 2 * margin) // SLICE_BASES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                rows, gap = batch.slice(a, b - a), "N" * margin
                text = gap + (gap + gap).join(texts[a:b]) + gap
                ends = np.cumsum(sizes[a:b] + 2 * margin)
                yield rows, CODES[np.frombuffer(text.encode("ascii", "replace"), np.uint8)], ends - sizes[a:b] - margin


def packed(codes: np.ndarray) -> np.ndarray:
    """The 31 bases around each place, the first in the highest bits."""
    ones = np.concatenate([np.zeros(SIDE, np.int64), codes & 3, np.zeros(SIDE + 1, np.int64)]).astype(np.int64)
    runs = {1: ones}
    for n in (1, 2, 4, 8):
        runs[2 * n] = (runs[n][:-n] << (2 * n)) | runs[n][n:]
    out, at = np.zeros(len(codes), np.int64), 0
    for n in (16, 8, 4, 2, 1):
        out = (out << (2 * n)) | runs[n][at : at + len(codes)]
        at += n
    return out


def both_strands(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the bases around each place, and that of their reverse complement."""
    return packed(codes), packed(3 - (codes[::-1] & 3))[::-1]


def further(strands: tuple[np.ndarray, np.ndarray], at: np.ndarray, turned: np.ndarray) -> list[np.ndarray]:
    """The numbers on both sides of some places, read in the direction of each place."""
    spots = [np.clip(at + np.where(turned, -STEP * j, STEP * j), 0, len(strands[0]) - 1) for j in FURTHER]
    return [np.where(turned, strands[1][spot], strands[0][spot]) for spot in spots]


def places(
    codes: np.ndarray, strands: tuple[np.ndarray, np.ndarray] | None = None, middles: Iterable[int] = frozenset(STRETCHES.values())
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each base: the number of its place, whether that is the reverse complement, how many middle bases are known (one of `middles`), and their hash."""
    turned = (codes & 2) > 0
    forward, backward = both_strands(codes) if strands is None else strands
    bases = np.where(turned, backward, forward)
    unknown = np.concatenate([np.zeros(SIDE + 1, np.int64), np.cumsum(codes > 3), np.zeros(SIDE, np.int64)])
    unknown[len(codes) + SIDE + 1 :] = unknown[len(codes) + SIDE]
    known = np.zeros(len(codes), np.int8)
    for k in sorted(middles):
        first = SIDE - k // 2
        known[unknown[first + k : first + k + len(codes)] == unknown[first : first + len(codes)]] = k
    middle = ((bases >> (2 * (SIDE - 15 // 2))) & ((1 << 30) - 1)).astype(np.uint64)
    mixed = (middle + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return bases, turned, known, np.where(known == 15, mixed >> np.uint64(33), np.uint64(1 << 32)).astype(np.int64)


def running(best: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """The least or greatest of each n neighbouring values."""
    have = 1
    while have < n:
        step = min(have, n - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def stretch_of(hashes: np.ndarray) -> np.ndarray:
    """The longest stretch, 32, 24 or 16 bases, in which each place has the least hash; 0 if there is none."""
    out = np.zeros(len(hashes), np.int8)
    for size in (16, 24, 32):
        n = size - STRETCHES[size] + 1
        least = running(np.minimum, hashes, n)
        edge = np.full(n - 1, -1)
        out[running(np.maximum, np.concatenate([edge, least, edge]), n) == hashes] = size
    return out


def genome_places(chunks: DataFrame) -> DataFrame:
    """Every place of the genome: contig, pos, bases, turned, known, and the stretch it is chosen for.

    The numbers further on are null unless all their bases are known and the
    place is chosen for a long stretch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, begins in slices(batches, "seq", REACH):
            strands = both_strands(codes)
            bases, turned, known, hashes = places(codes, strands)
            stretch = stretch_of(hashes)
            unknown = np.append(0, np.cumsum(codes > 3))
            starts, own, sizes = (rows.column(c).to_numpy() for c in ("start", "own_len", "size"))
            # the first REACH places of a chunk are left to the one before it
            first = np.where(starts == 1, 0, np.minimum(REACH, sizes))
            counts = np.maximum(0, np.minimum(own + REACH, sizes) - first)
            row = np.repeat(np.arange(len(counts)), counts)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]
            at = begins[row] + inside
            kept = known[at] > 0
            at, row, inside = at[kept], row[kept], inside[kept]
            wide = (stretch[at] >= WIDE) & (unknown[at + REACH + 1] == unknown[at - REACH])
            sides = np.zeros((len(FURTHER), len(at)), np.int64)
            sides[:, wide] = further(strands, at[wide], turned[at[wide]])
            yield pa.RecordBatch.from_arrays(
                [rows.column("contig").take(pa.array(row)), *map(pa.array, (starts[row] + inside, bases[at], turned[at], known[at], stretch[at])), *(pa.array(side, mask=~wide) for side in sides)],
                names=["contig", "pos", "bases", "turned", "known", "stretch", *(f"side_{i}" for i in range(len(FURTHER)))],
            )

    windows = chunk_windows(chunks, 2 * REACH).select("contig", "start", "seq", F.col("own_len").cast("long").alias("own_len"), F.length("seq").cast("long").alias("size"))
    return windows.mapInArrow(run, "contig string, pos long, bases long, turned boolean, known byte, stretch byte" + "".join(f", side_{i} long" for i in range(len(FURTHER))))


def bits_around(before: np.ndarray, after: np.ndarray, turned: np.ndarray, j: int = 0) -> np.ndarray:
    """A bit for each base of a place's number, or of the j-th further on, from so many bases before the place to so many after it."""
    before, after = np.where(turned, after, before), np.where(turned, before, after)
    first, last = np.clip(-before - STEP * j, -SIDE, SIDE + 1), np.clip(after - STEP * j, -SIDE - 1, SIDE)
    return ((np.int64(1) << (2 * (SIDE + 1 - first))) - 1) & ~((np.int64(1) << (2 * (SIDE - last))) - 1) & 0x5555555555555555


def bits_of_read(place: np.ndarray, sizes: np.ndarray, seg: np.ndarray, segments: int, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a place's own number and those further on: a bit for each base that lies in the read, and in the segment before the place's own."""
    start, length = np.maximum(seg - 1, 0) * sizes // segments, sizes // segments
    inside = [bits_around(place, sizes - 1 - place, turned, j) for j in (0, *FURTHER)]
    earlier = [bits_around(place - start, start + length - 1 - place, turned, j) for j in (0, *FURTHER)]
    return np.stack(inside, axis=1), np.stack(earlier, axis=1)


def read_places(reads: DataFrame, segments: int, wide: bool = False) -> DataFrame:
    """One place for each segment of a read whose bases are all known.

    reads: any columns with seq and k, the stretch that fits in a segment.
    Segments are equally long; up to two bases between them belong to none.
    Added: seg, at (the place in the read, from 0), bases, turned, inside and
    exact (a bit for each of the bases that lie in the read and in the segment).
    If `wide`, also the numbers further on (side_0 and so on), the bits of the
    bases in the read for the two next ones (see NEXT), and whether the segment
    before is known and within reach (again).
    """
    extra = {f"side_{i}": "long" for i in range(len(FURTHER))} | {f"inside_{i}": "long" for i in NEXT} | {"again": "boolean"} if wide else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, codes, begins in slices(batches, "seq"):
            strands = both_strands(codes)
            bases, turned, _, hashes = places(codes, strands, (15,))
            unknown = np.append(0, np.cumsum(codes > 3))
            stretch = rows.column("k").to_numpy().astype(np.int64)
            sizes = np.append(begins[1:] - 2 * MARGIN, len(codes) - MARGIN) - begins
            found = []
            for k in np.unique(stretch).tolist():
                mine = np.flatnonzero(stretch == k)
                for seg in range(segments):
                    start = begins[mine] + seg * sizes[mine] // segments
                    clean = unknown[start + sizes[mine] // segments] == unknown[start]
                    row, start = mine[clean], start[clean]
                    choice = np.arange(k - STRETCHES[k] + 1)
                    at = start + STRETCHES[k] // 2 + (np.argmin(hashes[start[:, None] + STRETCHES[k] // 2 + choice], axis=1) if len(choice) > 1 else 0)
                    found.append((row, at, at - start, np.full(len(row), seg)))
            row, at, into, seg = (np.concatenate(x) for x in zip(*found, strict=True))
            place = at - begins[row]
            inside = bits_around(place, sizes[row] - 1 - place, turned[at])
            exact = bits_around(into, sizes[row] // segments - 1 - into, turned[at])
            columns = [c.take(pa.array(row)) for c in rows.columns]
            more = []
            if wide:
                length = sizes[row] // segments
                start = np.maximum(seg - 1, 0) * sizes[row] // segments
                again = (seg > 0) & (place - start <= REACH) & (unknown[begins[row] + start + length] == unknown[begins[row] + start])
                more = [pa.array(side) for side in further(strands, at, turned[at])]
                more += [pa.array(bits_around(place, sizes[row] - 1 - place, turned[at], FURTHER[i])) for i in NEXT]
                more.append(pa.array(again))
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(pa.array, (seg.astype(np.int32), place, bases[at], turned[at], inside, exact)), *more],
                names=[*rows.schema.names, "seg", "at", "bases", "turned", "inside", "exact", *extra],
            )

    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in reads.schema.fields)
    return reads.mapInArrow(run, f"{given}, seg int, at long, bases long, turned boolean, inside long, exact long" + "".join(f", {name} {kind}" for name, kind in extra.items()))


ship_by_value(__name__)
