"""Piles aligned reads up on the genome: which bases were seen at each position.

Each task walks its own alignments and adds up what it sees per run and genome
chunk, so a task sends one short row per run and chunk, however many reads lie
there, and never a row per base.  The rows of a chunk are then added up in
order, one at a time, next to the chunk's own bases.  No task holds more than
one chunk's counts, even if a third of all reads lie on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.sources.genome import CHUNK

ship_by_value(__name__)

#: Counted separately at each position: A, C, G, T, and any other or unknown base.
CHANNELS = 5
BASES = np.full(256, 4, np.int64)
for _number, _base in enumerate("ACGT"):
    BASES[ord(_base)] = BASES[ord(_base.lower())] = _number
CIGAR = re.compile(r"(?:[0-9]{1,9}[MIDNSHP=X])+")
STEP = re.compile(r"([0-9]+)([MIDNSHP=X])")
#: Counts that a task gathers before it sends them on.
HELD = 1_000_000
#: Bases looked at in one go; reads without bases are taken to have USUAL_LENGTH.
SLICE_BASES, USUAL_LENGTH = 250_000, 150
PARTIAL = "contig string, chunk long, run_id string, codes binary, counts binary"


def aligned_stretches(cigar: str | None) -> tuple[list[tuple[int, int, int]], int] | None:
    """Stretches of (place in the read, place on the genome, length) and the read's length; None if malformed."""
    if not cigar or not CIGAR.fullmatch(cigar):
        return None
    read, genome, out = 0, 0, []
    for size, step in STEP.findall(cigar):
        n = int(size)
        if step in "M=X":
            out.append((read, genome, n))
        read += n if step in "MIS=X" else 0
        genome += n if step in "MDN=X" else 0
    return out, read


def observed_bases(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, position from 0 and channel of every aligned base of the batch."""
    cigars = rows.column("cigar").dictionary_encode()
    walks = [aligned_stretches(c) for c in cigars.dictionary.to_pylist()]
    which = cigars.indices.fill_null(len(walks)).to_numpy(zero_copy_only=False)
    walks.append(None)
    seq = rows.column("seq").cast(pa.large_string())
    if not pc.all(pc.string_is_ascii(seq)).as_py():
        seq = pc.replace_substring_regex(seq, r"[^\x00-\x7F]", "N")
    lengths = pc.binary_length(seq).fill_null(-1).to_numpy(zero_copy_only=False)
    needed = np.array([w[1] if w else -2 for w in walks])[which]
    first = rows.column("pos").fill_null(0).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(((lengths == needed) | ((lengths < 0) & (needed >= 0))) & (first > 0))
    bounds = np.concatenate([[0], np.cumsum([len(w[0]) if w else 0 for w in walks])])
    stretches = np.array([s for w in walks if w for s in w[0]], np.int64).reshape(-1, 3)
    own = np.repeat(fits, np.diff(bounds)[which[fits]])
    nth = np.arange(len(own)) - np.searchsorted(own, own)
    read_at, genome_at, size = stretches[bounds[which[own]] + nth].T if len(own) else np.zeros((3, 0), np.int64)
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    offsets = np.frombuffer(seq.buffers()[1], np.int64)[seq.offset : seq.offset + len(seq) + 1]
    data = np.frombuffer(seq.buffers()[2] or b"", np.uint8)
    base_at = np.repeat(offsets[own] + read_at, size) + inside
    known = np.repeat(lengths[own] >= 0, size)
    channel = np.full(len(inside), CHANNELS - 1)
    channel[known] = BASES[data[base_at[known]]]
    return np.repeat(own, size), np.repeat(first[own] - 1 + genome_at, size) + inside, channel


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few enough at a time that their bases take little memory, however long the reads are."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("seq")).fill_null(USUAL_LENGTH).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BASES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in pairwise(edges):
            yield batch.slice(a, b - a)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def count_bases(aligned: DataFrame) -> DataFrame:
    """Partial counts per genome chunk and run of `aligned` (run_id, contig, pos, cigar, seq).

    A record whose CIGAR is missing, malformed or unfit for its bases counts
    nowhere.  A null seq counts as unknown bases.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[tuple, int] = {}  # (run, contig, chunk) seen by this task since it last sent counts
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, np.diff(keys // (CHUNK * CHANNELS)) > 0)[: len(keys)])
            bounds = np.append(starts, len(keys)).astype(np.int32)
            names = list(places)
            runs, contigs, chunks = zip(*(names[k] for k in (keys[starts] // (CHUNK * CHANNELS)).tolist()), strict=True) if len(starts) else ((), (), ())

            def packed(values: np.ndarray, kind: str) -> pa.Array:
                return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds * np.dtype(kind).itemsize), pa.py_buffer(values.astype(kind))])

            return pa.RecordBatch.from_arrays([pa.array(contigs, pa.string()), pa.array(chunks, pa.int64()), pa.array(runs, pa.string()), packed(keys % (CHUNK * CHANNELS), "<u2"), packed(counts, "<u4")], names=["contig", "chunk", "run_id", "codes", "counts"])

        for batch in in_slices(batches):
            own, at, channel = observed_bases(batch)
            run, contig = (batch.column(c).dictionary_encode() for c in ("run_id", "contig"))
            chunk = at // CHUNK
            spot = np.column_stack([run.indices.to_numpy(zero_copy_only=False)[own], contig.indices.to_numpy(zero_copy_only=False)[own], chunk])
            new = np.append(True, (spot[1:] != spot[:-1]).any(axis=1))[: len(spot)]
            runs, contigs = run.dictionary.to_pylist(), contig.dictionary.to_pylist()
            numbers = np.array([places.setdefault((runs[r], contigs[c], k), len(places)) for r, c, k in spot[new].tolist()], np.int64)
            fresh = numbers[np.cumsum(new) - 1] * (CHUNK * CHANNELS) + at % CHUNK * CHANNELS + channel if len(spot) else at
            keys, counts = summed(np.concatenate([keys, fresh]), np.concatenate([counts, np.ones(len(fresh), np.int64)]))
            if len(keys) > HELD:
                yield rows()
                places.clear()
                keys, counts = keys[:0], counts[:0]
        yield rows()

    return aligned.select("run_id", "contig", "pos", "cigar", "seq").where(F.col("contig").isNotNull()).mapInArrow(walk, PARTIAL)


def chunks_with_counts(counts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each genome chunk's bases, followed by its counts run by run."""
    genome = chunks.select("contig", F.floor(F.col("start") / CHUNK).cast("long").alias("chunk"), F.lit(None).cast("string").alias("run_id"), F.col("seq").cast("binary").alias("codes"), F.lit(None).cast("binary").alias("counts"))
    rows = genome.withColumn("part", F.lit(0)).unionByName(counts.withColumn("part", F.lit(1)))
    return rows.repartition("contig", "chunk").sortWithinPartitions("contig", "chunk", "part", "run_id")


def chunk_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], np.ndarray, str | None, np.ndarray | None]]:
    """(contig and chunk, its bases, run, the run's counts by position and channel); a last one per chunk has no run.

    Counts on contigs that the genome lacks, or behind a contig's end, are left out.
    """
    here, bases, run = None, np.zeros(0, np.int64), None
    total = np.zeros((CHUNK, CHANNELS), np.int64)
    for batch in batches:
        # a few rows at a time, since each may hold the counts of a whole chunk
        for row in chain.from_iterable(batch.slice(i, 64).to_pylist() for i in range(0, len(batch), 64)):
            spot = (row["contig"], row["chunk"])
            if run is not None and (spot != here or row["run_id"] != run or row["part"] == 0):
                yield here, bases, run, total[: len(bases)]
                total[:], run = 0, None
            if row["part"] == 0:
                if here is not None:
                    yield here, bases, None, None
                here, bases = spot, BASES[np.frombuffer(row["codes"], np.uint8)]
            elif spot == here:
                run = row["run_id"]
                total.reshape(-1)[np.frombuffer(row["codes"], "<u2")] += np.frombuffer(row["counts"], "<u4")
    if run is not None:
        yield here, bases, run, total[: len(bases)]
    if here is not None:
        yield here, bases, None, None


def differing_sites(aligned: DataFrame, chunks: DataFrame, min_reads: int = 2, min_share: float = 0.2) -> DataFrame:
    """Positions and bases that differ from the genome in at least `min_reads` reads and `min_share` of the reads with either base.

    Columns: contig, pos, ref, alt, ref_reads, alt_reads, depth (reads with any
    of A, C, G and T over all runs) and runs (distinct ones with alt).
    """
    shape = "contig string, pos long, ref string, alt string, ref_reads long, alt_reads long, depth long, runs long"
    names = [c.split()[0] for c in shape.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, runs = np.zeros((CHUNK, 4), np.int64), np.zeros((CHUNK, 4), np.int64)
        letters = np.array(list("ACGT"))
        for (contig, chunk), bases, run, counts in chunk_runs(batches):
            if run is not None:
                seen[: len(bases)] += counts[:, :4]
                runs[: len(bases)] += counts[:, :4] > 0
                continue
            known = np.flatnonzero(bases < 4)
            ref_reads = np.zeros(len(bases), np.int64)
            ref_reads[known] = seen[known, bases[known]]
            at, alt = np.nonzero(seen[: len(bases)] >= max(min_reads, 1))
            good = (bases[at] < 4) & (bases[at] != alt)
            at, alt = at[good], alt[good]
            good = seen[at, alt] / (ref_reads[at] + seen[at, alt]) >= min_share
            at, alt = at[good], alt[good]
            if len(at):
                columns = [[contig] * len(at), chunk * CHUNK + at + 1, letters[bases[at]], letters[alt], ref_reads[at], seen[at, alt], seen[at].sum(axis=1), runs[at, alt]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
            seen[:], runs[:] = 0, 0

    return chunks_with_counts(count_bases(aligned), chunks).mapInArrow(compare, shape)


def variant_sites(aligned: DataFrame, chunks: DataFrame, min_reads: int = 2, min_share: float = 0.2) -> DataFrame:
    """Positions where reads disagree with the genome: one row per other base with enough reads and share of the depth."""
    found = differing_sites(aligned, chunks, min_reads, min_share)
    return found.where(F.col("alt_reads") / F.col("depth") >= min_share).select("contig", "pos", "ref", "alt", "depth", "alt_reads", "runs")


def genome_coverage(aligned: DataFrame, chunks: DataFrame, contigs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and contig, how many positions its reads cover and how deeply.

    contigs: contig and length, those without bases left out; runs: run_id of
    every run to report, also where its reads cover nothing.
    """

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (contig, _), _, run, counts in chunk_runs(batches):
            if run is not None:
                depth = counts.sum(axis=1)
                out.append((run, contig, int((depth > 0).sum()), int(depth.sum())))
            if len(out) >= 10000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["run_id", "contig", "covered", "bases"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["run_id", "contig", "covered", "bases"])

    parts = chunks_with_counts(count_bases(aligned), chunks).mapInArrow(cover, "run_id string, contig string, covered long, bases long")
    sums = parts.groupBy("run_id", "contig").agg(F.sum("covered").alias("covered"), F.sum("bases").alias("bases"))
    # the catalogue has one row per contig and is bounded by the genome
    listed = contigs.where(F.col("length") > 0).agg(F.collect_list(F.struct("contig", "length"))).scalar()
    every = runs.select("run_id", F.inline(listed))
    covered, bases = (F.coalesce(F.col(c), F.lit(0)) for c in ("covered", "bases"))
    return every.join(sums, ["run_id", "contig"], "left").select("run_id", "contig", "length", covered.alias("covered_bases"), (covered / F.col("length")).alias("covered_share"), (bases / F.col("length")).alias("mean_depth"))
