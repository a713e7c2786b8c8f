"""Read mapping on Spark: exact ungapped placement with at most two mismatches.

A placement (contig, pos, strand) compares the read ('+') or its reverse
complement ('-') with genome bases pos .. pos + L - 1.  Mismatches are the
differing positions; an N in either sequence always differs.

Seed and verify, after the pigeonhole principle: cut each read into
``max_mismatch + 1`` segments; a placement with at most ``max_mismatch``
mismatches matches at least one segment exactly.  So every candidate is found by an equi-join of places in the reads
with places in the genome, and no placement is missed:

1. seeds: per read and segment, one place within its first k bases, k the
   longest stretch that fits in it.  It stands for both strands (see
   :mod:`helixbatch.operators.seeds`);
2. candidates: a join on the middle bases of the places gives the hits.  Long
   segments need only a tenth of the genome's places.  The bases around tell at
   once how many differ, so chance hits of short seeds and most hits in similar
   repeats go no further;
3. verify: join on (contig, chunk) with overlapped genome windows and count
   mismatches (a vectorised pandas UDF over Arrow batches); a placement found
   by several seeds is kept only from the first seed that matches it, so no
   deduplication shuffle is needed;
4. choose: one group-by per spot picks each mate's best placement (least
   mismatches, then contig order, position, '+' before '-').  All of that is
   packed into one number whose minimum is hashed, not sorted, and combined
   before the shuffle.  The row of a spot has both mates, so pairing them needs
   no further grouping.

The index is built once per genome and reused (see :func:`kmer_index`).
Skewed k-mers (repeats) and crowded genome chunks are split by adaptive
execution's skew-join handling; nothing is capped.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helixbatch.functions.code_points import one_by_one
from helixbatch.functions.shipping import ship_by_value
from helixbatch.operators.seeds import FURTHER, NEXT, SIDE, STRETCHES, WIDE, bits_of_read, genome_places, read_places
from helixbatch.session import materialise
from helixbatch.sources.genome import CHUNK, chunk_windows

ship_by_value(__name__)

MAX_MISMATCH = 2
MIN_READ_LENGTH = 20
# Seeds of one length, and windows of the genome, are sent to all tasks up to this size.
SENT_BYTES = 16 << 20
# Windows hold a chunk plus the next chunk's first WINDOW_OVERLAP bases, so
# reads of up to WINDOW_OVERLAP + 1 bases can be verified.
WINDOW_OVERLAP = CHUNK
SLICE = 64
MAX_INSERT = 1000


# -- genome index ---------------------------------------------------------------


def genome_positions(chunks: DataFrame, k: int = 16) -> DataFrame:
    """``(contig, pos, kmer)``: the up-to-`k` genome bases starting at every position.

    Chunks are extended by ``k - 1`` bases of the next chunk, so k-mers across
    chunk and line boundaries are included; near a contig's end the k-mer is
    shorter.  Chunks are cut into slices of 64 positions before the k-mers are
    taken, which keeps substring work linear in the chunk length.
    """
    w = chunk_windows(chunks, k - 1)
    n_slices = F.greatest(F.ceil(F.col("own_len") / SLICE).cast("int"), F.lit(1))
    slices = w.select(
        "contig", "start", "own_len", "seq", F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("j")
    ).select(
        "contig",
        (F.col("start") + F.col("j") * SLICE).alias("s_start"),
        F.least(F.lit(SLICE), F.col("own_len") - F.col("j") * SLICE).alias("n_pos"),
        F.substring("seq", F.col("j") * SLICE + 1, SLICE + k - 1).alias("s"),
    ).where(F.col("n_pos") > 0)
    per_pos = slices.select("contig", "s_start", "s", F.explode(F.sequence(F.lit(0), F.col("n_pos") - 1)).alias("i"))
    return per_pos.select(
        "contig",
        (F.col("s_start") + F.col("i")).alias("pos"),
        F.substring("s", F.col("i") + 1, k).alias("kmer"),
    )


def kmer_index(chunks: DataFrame) -> DataFrame:
    """The mapping index: every genome position with the bases around it, see `genome_places`.

    One index serves every seed length, as shorter seeds match fewer of the
    middle bases.  No k-mer is left out: repeats are kept so that every
    placement is found.
    """
    return genome_places(chunks)


def kmer_hits(chunks: DataFrame, k: int = 16) -> DataFrame:
    """Full-length all-ACGT k-mers with their positions and genome-wide hit count.

    ``hits`` counts the positions of the k-mer over all contigs, forward
    strand.  Counts are combined map-side before the shuffle and joined back
    on the k-mer, so a k-mer repeated a million times never gathers its
    positions in one task (the join's skewed side is split by adaptive
    execution).
    """
    acgt = genome_positions(chunks, k).where(F.col("kmer").rlike(f"^[ACGT]{{{k}}}$"))
    counts = acgt.groupBy("kmer").agg(F.count(F.lit(1)).alias("hits"))
    return acgt.join(counts, "kmer")


def seed_index(hits: DataFrame, max_hits: int = 2) -> DataFrame:
    """Reusable seed table: ``(contig, pos, kmer)`` of k-mers with at most `max_hits` hits."""
    return hits.where(F.col("hits") <= max_hits).select("contig", "pos", "kmer")


def repeat_seeds(chunks: DataFrame, k: int = 16, max_hits: int = 2) -> DataFrame:
    """All-ACGT k-mers with more than `max_hits` hits, and their hit count (one aggregation)."""
    acgt = genome_positions(chunks, k).where(F.col("kmer").rlike(f"^[ACGT]{{{k}}}$"))
    return acgt.groupBy("kmer").agg(F.count(F.lit(1)).alias("hits")).where(F.col("hits") > max_hits)


# -- verification UDF ---------------------------------------------------------

_PROFILE = T.StructType([T.StructField("nm", T.IntegerType()), T.StructField("first_seed", T.IntegerType())])
_N = ord("N")
COMPLEMENT = str.maketrans("ACGT", "TGCA")


def mismatch_profile_batch(read: pd.Series, ref: pd.Series, k: pd.Series, segments: int, backward: pd.Series | None = None) -> pd.DataFrame:
    """Mismatches per row and the first segment (its first k bases) that matches exactly; `backward` rows compare the reverse complement."""
    if len(read) == 0:
        return pd.DataFrame({"nm": pd.Series([], dtype="int32"), "first_seed": pd.Series([], dtype="int32")})
    there = ref.tolist()
    if backward is not None:
        there = [s.translate(COMPLEMENT)[::-1] if b else s for s, b in zip(there, backward.tolist(), strict=True)]
    lengths = np.array([len(s) for s in there], np.int64)
    starts = np.cumsum(lengths) - lengths
    qa, ra = one_by_one("".join(read.tolist()), "".join(there))
    # the sums over all earlier bases, so that any stretch takes two of them
    cs = np.zeros(len(qa) + 1, np.int32)
    np.cumsum((qa != ra) | (qa == _N), dtype=np.int32, out=cs[1:])
    nm = cs[starts + lengths] - cs[starts]
    kk = k.to_numpy(dtype=np.int64)
    first = np.full(len(read), -1, dtype=np.int32)
    for j in range(segments - 1, -1, -1):
        at = starts + (j * lengths) // segments
        first[cs[at + kk] == cs[at]] = j
    return pd.DataFrame({"nm": nm, "first_seed": first})


def _profile_udf(segments: int):
    @F.pandas_udf(_PROFILE)
    def profile(read: pd.Series, ref: pd.Series, k: pd.Series, strand: pd.Series) -> pd.DataFrame:
        return mismatch_profile_batch(read, ref, k, segments, strand)

    # Marked non-deterministic only so that the optimizer evaluates it once
    # per row instead of copying it into both the filter and the projection.
    return profile.asNondeterministic()


# -- mapping ------------------------------------------------------------------


def reverse_complement(seq: Column) -> Column:
    """A/T and C/G swapped, N and other letters kept, then reversed."""
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def seed_length(length: Column, segments: int) -> Column:
    """The longest stretch that fits in a segment of a read."""
    seg = F.floor(length / segments)
    return F.coalesce(*[F.when(seg >= k, F.lit(k)) for k in sorted(STRETCHES, reverse=True)])


def read_seeds(reads: DataFrame, k: int, max_mismatch: int = MAX_MISMATCH) -> DataFrame:
    """Per segment of the reads that use this seed length: one place by which the genome is searched."""
    length = F.length("seq")
    mine = reads.where((length >= MIN_READ_LENGTH) & (seed_length(length, max_mismatch + 1) == k))
    return read_places(mine.select("run_id", "read_id", "mate", "seq", length.alias("L"), F.lit(k).alias("k")), max_mismatch + 1, k >= WIDE)


def seed_bytes(reads: DataFrame, max_mismatch: int = MAX_MISMATCH) -> dict[tuple[bool, int], int]:
    """About how many bytes the seeds of each length take, for reads that a window can hold and for longer ones."""
    segments, length = max_mismatch + 1, F.length("seq")
    kinds = [(length > WINDOW_OVERLAP + 1).alias("long"), seed_length(length, segments).alias("k")]
    sizes = reads.where(length >= MIN_READ_LENGTH).groupBy(*kinds).agg(F.sum(segments * (length + 150)).alias("bytes"))
    return {(r.long, r.k): r.bytes for r in sizes.collect() if r.k is not None}


def _differing(bases: str, there: str) -> Column:
    """The lower bit of each base that differs, among other bits."""
    bits = F.col(bases).bitwiseXOR(F.col(there))
    return bits.bitwiseOR(F.shiftright(bits, 1))


#: A place's own number, which has no suffix, and those further on.
NUMBERS = ("", *(f"_{i}" for i in range(len(FURTHER))))


def _in_one(*names: str) -> Column:
    """Numbers in one column, without nulls; rows of many columns make the join several times slower."""
    return F.array(*(F.coalesce(n, F.lit(0).cast("long")) for n in names))


def _still_fits(max_mismatch: int):
    @F.arrow_udf("boolean")
    def fits(known: pa.Array, read: pa.Array, there: pa.Array, at: pa.Array, length: pa.Array, seg: pa.Array, turned: pa.Array, again: pa.Array) -> pa.Array:
        """Whether a hit fits further on too and the segment before doesn't find it; yes where bases are unknown."""
        bits = (read.flatten().to_numpy() ^ there.flatten().to_numpy()).reshape(len(read), len(NUMBERS))
        bits |= bits >> 1
        place, sizes, seg = (x.to_numpy().astype(np.int64) for x in (at, length, seg))
        known, turned, again = (x.to_numpy(zero_copy_only=False) for x in (known, turned, again))
        inside, earlier = bits_of_read(place, sizes, seg, max_mismatch + 1, turned)
        differing = np.bitwise_count(bits & inside).sum(axis=1)
        new = ((bits & earlier) != 0).any(axis=1) | ~again
        return pa.array(~known | ((differing <= max_mismatch) & new))

    return fits


def seed_hits(reads: DataFrame, index: DataFrame, sizes: dict[int, int], max_mismatch: int = MAX_MISMATCH) -> DataFrame:
    """Join the reads' seeds with the index on their middle bases; hits that differ in the segment, or too often around it, are dropped.

    So are those that the segment before finds as well.

    `sizes` gives the bytes of the seeds of each length in use.  Those of a few
    short reads are sent to all tasks, so that the index need not be shuffled
    for them.
    """
    parts = []
    kept = ["run_id", "read_id", "mate", "seq", "L", "seg", "at", "turned", "contig", "hit", "turned_there"]
    for k, size in sorted(sizes.items()):
        n = STRETCHES[k]

        def middle(bases: str, n: int = n) -> Column:
            return F.shiftright(bases, 2 * (SIDE - n // 2)).bitwiseAND((1 << (2 * n)) - 1)

        chosen = (F.col("known") >= n) & (F.col("stretch") >= (k if k > n else 0))
        side = index.withColumnsRenamed({f"side_{i}": f"there_{i}" for i in range(len(FURTHER))}).where(chosen)
        far = [*(f"there_{i}" for i in NEXT), _in_one("bases", *(f"there{i}" for i in NUMBERS[1:])).alias("all_there")] if k >= WIDE else []
        side = side.select("contig", F.col("pos").alias("hit"), F.col("bases").alias("there"), F.col("turned").alias("turned_there"), middle("bases").alias("key"), *far)
        mine = read_seeds(reads, k, max_mismatch)
        near = [f"{name}_{i}" for name in ("side", "inside") for i in NEXT] if k >= WIDE else []
        known = [_in_one("bases", *(f"side{i}" for i in NUMBERS[1:])).alias("all_read"), "again"] if k >= WIDE else []
        mine = mine.select(*kept[:8], "bases", "inside", "exact", middle("bases").alias("key"), *near, *known)
        mine = F.broadcast(mine) if size <= SENT_BYTES else mine
        bits = _differing("bases", "there")
        found = mine.join(side, "key").where((bits.bitwiseAND(F.col("exact")) == 0) & (F.bit_count(bits.bitwiseAND(F.col("inside"))) <= max_mismatch))
        if k >= WIDE:
            # most copies of a repeat differ close by already, and go no further than the join
            close = [F.bit_count(_differing(f"side_{i}", f"there_{i}").bitwiseAND(F.col(f"inside_{i}"))) for i in NEXT]
            found = found.where(F.coalesce(sum(close, F.bit_count(bits.bitwiseAND(F.col("inside")))) <= max_mismatch, F.lit(True)))
            found = found.where(_still_fits(max_mismatch)(F.col(f"there_{NEXT[0]}").isNotNull(), "all_read", "all_there", "at", "L", "seg", "turned", "again"))
        parts.append(found.select(*kept))
    found = reduce(DataFrame.unionByName, parts)
    backward = F.col("turned") != F.col("turned_there")
    before = F.when(backward, F.col("L") - 1 - F.col("at")).otherwise(F.col("at"))
    return found.select("run_id", "read_id", "mate", "seq", "L", "seg", "contig", (F.col("hit") - before).alias("pos"), backward.cast("int").alias("strand"))


def candidates(reads: DataFrame, index: DataFrame, windows: DataFrame, max_mismatch: int = MAX_MISMATCH, chunk: int = CHUNK) -> DataFrame:
    """Verified placements with at most `max_mismatch` mismatches, one row per placement."""
    sizes = seed_bytes(reads, max_mismatch) or {(False, max(STRETCHES)): 0}
    # one byte a base, so that a stretch is cut out without counting characters up to it
    w = windows.select("contig", F.col("start").alias("wstart"), F.regexp_replace("seq", r"[^\x00-\x7F]", "N").cast("binary").alias("wseq"), "ordinal")
    # a small genome is sent to all tasks, so that the hits need not be shuffled for it
    held = windows.agg(F.sum(F.length("seq"))).first()[0] or 0
    sent = F.broadcast(w) if held <= SENT_BYTES else w
    parts = []
    for is_long in sorted({kind for kind, _ in sizes}):
        mine = reads.where((F.length("seq") > WINDOW_OVERLAP + 1) == is_long)
        longest, *shorter = sorted((k for kind, k in sizes if kind == is_long), reverse=True)
        placed = seed_hits(mine, index, {longest: sizes[is_long, longest]}, max_mismatch)
        if shorter:
            # each seed length reads the reads once more, so those of the shorter ones are set apart
            few = materialise(mine.where(F.length("seq") < longest * (max_mismatch + 1)), "short-reads")
            placed = placed.unionByName(seed_hits(few, index, {k: sizes[is_long, k] for k in shorter}, max_mismatch))
        placed = placed.where(F.col("pos") >= 1)
        placed = placed.withColumn("wstart", F.floor((F.col("pos") - 1) / chunk) * chunk + 1)
        if not is_long:
            parts.append(placed.join(sent, ["contig", "wstart"]))
            continue
        # a window holds its chunk and WINDOW_OVERLAP more bases; a longer read is compared with all chunks it touches
        last = F.floor((F.col("pos") + F.col("L") - 2) / chunk) * chunk + 1
        touched = placed.withColumn("first", F.col("wstart")).withColumn("wstart", F.explode(F.sequence("first", last, F.lit(chunk).cast("long"))))
        keys = [c for c in placed.columns if c != "wstart"]
        parts.append(touched.join(w.withColumn("wseq", F.substring("wseq", 1, chunk)), ["contig", "wstart"]).groupBy(*keys, F.col("first").alias("wstart")).agg(
            F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("wstart", "wseq"))), lambda p: p["wseq"].cast("string")), "").cast("binary").alias("wseq"), F.min("ordinal").alias("ordinal")
        ))
    joined = reduce(DataFrame.unionByName, parts)
    ref = F.substring("wseq", (F.col("pos") - F.col("wstart") + 1).cast("int"), F.col("L"))
    inside = joined.where(F.length("wseq") - (F.col("pos") - F.col("wstart")) >= F.col("L"))
    segment = F.floor(F.col("L") / (max_mismatch + 1))
    prof = _profile_udf(max_mismatch + 1)(F.col("seq"), ref.cast("string"), segment, F.col("strand"))
    checked = inside.withColumn("p", prof)
    return checked.where((F.col("p.first_seed") == F.col("seg")) & (F.col("p.nm") <= max_mismatch)).select(
        "run_id", "read_id", "mate", "contig", "ordinal", "pos", "strand", F.col("p.nm").alias("nm")
    )


def mapping_windows(chunks: DataFrame, contigs: DataFrame, overlap: int = WINDOW_OVERLAP) -> DataFrame:
    """Genome windows for verification, with the contig's header order."""
    return chunk_windows(chunks, overlap).join(contigs.select("contig", "ordinal"), "contig")


# Bits of a placement's rank, from the highest: mismatches, contig order, position, strand.
POS_BITS, CONTIG_BITS = 35, 23


def _best(mate: int, nm_levels: int) -> list[Column]:
    """One mate's length, its best placement and how many it has at each number of mismatches."""
    mine = F.col("mate") == mate
    counts = [F.count_if(mine & (F.col("nm") == i)).alias(f"n{i}_{mate}") for i in range(nm_levels)]
    return [F.min(F.when(mine, F.col("rank"))).alias(f"best_{mate}"), F.max(F.when(mine, F.col("L"))).alias(f"L_{mate}"), *counts]


def _placement(mate: int, nm_levels: int, names: Column) -> Column:
    best = F.col(f"best_{mate}")
    nm = F.shiftright(best, POS_BITS + CONTIG_BITS + 1).cast("int")
    ordinal = F.shiftright(best, POS_BITS + 1).bitwiseAND((1 << CONTIG_BITS) - 1).cast("int")
    alone = F.lit(False)
    for i in range(nm_levels):
        alone = alone | ((nm == i) & (F.col(f"n{i}_{mate}") == 1))
    placed = F.struct(
        F.lit(mate).alias("mate"),
        F.get(names, ordinal - 1).alias("contig"),
        ordinal.alias("ordinal"),
        F.shiftright(best, 1).bitwiseAND((1 << POS_BITS) - 1).alias("pos"),
        F.when(best.bitwiseAND(1) == 0, F.lit("+")).when(best.isNotNull(), F.lit("-")).alias("strand"),
        nm.alias("nm"),
        F.when(alone, F.lit(60)).otherwise(F.lit(0)).alias("mapq"),
        F.col(f"L_{mate}").cast("int").alias("read_len"),
    )
    return F.when(F.col(f"L_{mate}").isNotNull(), placed)


def map_spots(reads: DataFrame, index: DataFrame, windows: DataFrame, contigs: DataFrame, max_mismatch: int = MAX_MISMATCH) -> DataFrame:
    """One row per spot (run_id, read_id) with the best placement of each mate, m1 and m2.

    A mate without a placement has nulls in it, a missing mate is null.  Reads
    and candidates are grouped together, so a read from a repeat sends one row
    per task and not one per place.  contigs: contig and ordinal, counted from 1
    without gaps; their names, bounded by the genome, are looked up at the end.
    """
    levels = max_mismatch + 1
    found = candidates(reads, index, windows, max_mismatch)
    rank = F.lit(0).cast("bigint")
    for part, bits in (("nm", 0), ("ordinal", CONTIG_BITS), ("pos", POS_BITS), ("strand", 1)):
        rank = F.shiftleft(rank, bits).bitwiseOR(F.col(part).cast("bigint"))
    spot = ["run_id", "read_id", "mate"]
    base = reads.select(*spot, F.length("seq").alias("L"), F.lit(None).cast("int").alias("nm"), F.lit(None).cast("bigint").alias("rank"))
    ranked = found.select(*spot, F.lit(None).cast("int").alias("L"), "nm", rank.alias("rank"))
    names = contigs.agg(F.sort_array(F.collect_list(F.struct("ordinal", "contig")))["contig"]).scalar()
    spots = base.unionByName(ranked).groupBy("run_id", "read_id").agg(*_best(1, levels), *_best(2, levels))
    return spots.select("run_id", "read_id", *(_placement(m, levels, names).alias(f"m{m}") for m in (1, 2)))


def read_rows(spots: DataFrame) -> DataFrame:
    """Each read's placement: run_id, read_id, mate, contig, ordinal, pos, strand, nm, mapq, read_len."""
    return spots.select("run_id", "read_id", F.inline(F.filter(F.array("m1", "m2"), lambda m: m.isNotNull())))


def map_reads(reads: DataFrame, index: DataFrame, windows: DataFrame, contigs: DataFrame, max_mismatch: int = MAX_MISMATCH) -> DataFrame:
    """Best placement of every read; see `map_spots` and `read_rows`."""
    return read_rows(map_spots(reads, index, windows, contigs, max_mismatch))


def pair_mates(spots: DataFrame, max_insert: int = MAX_INSERT) -> DataFrame:
    """SAM pair flags, mate placement and insert size of both mates of each spot; spots lacking either mate are absent."""
    spot = spots.where(F.col("m1").isNotNull() & F.col("m2").isNotNull())

    def mate_row(me: str, other: str, mate: int) -> Column:
        a, b = F.col(me), F.col(other)
        same = a["contig"].isNotNull() & (a["contig"] == b["contig"])
        end_a = a["pos"] + a["read_len"] - 1
        end_b = b["pos"] + b["read_len"] - 1
        span = F.greatest(end_a, end_b) - F.least(a["pos"], b["pos"]) + 1
        lead = (a["pos"] < b["pos"]) | ((a["pos"] == b["pos"]) & F.lit(mate == 1))
        tlen = F.when(same, F.when(lead, span).otherwise(-span)).otherwise(F.lit(0)).cast("bigint")
        plus_pos = F.when(a["strand"] == "+", a["pos"]).otherwise(b["pos"])
        minus_pos = F.when(a["strand"] == "-", a["pos"]).otherwise(b["pos"])
        proper = same & (a["strand"] != b["strand"]) & (plus_pos <= minus_pos) & (span <= max_insert)
        proper = F.coalesce(proper, F.lit(False))
        flag = (
            F.lit(1)
            + F.when(proper, 2).otherwise(0)
            + F.when(a["contig"].isNull(), 4).otherwise(0)
            + F.when(b["contig"].isNull(), 8).otherwise(0)
            + F.when(a["strand"] == "-", 16).otherwise(0)
            + F.when(b["strand"] == "-", 32).otherwise(0)
            + F.lit(64 if mate == 1 else 128)
        )
        return F.struct(
            F.lit(mate).alias("mate"),
            flag.cast("int").alias("flag"),
            a["contig"].alias("contig"),
            a["ordinal"].alias("ordinal"),
            a["pos"].alias("pos"),
            b["contig"].alias("mate_contig"),
            b["pos"].alias("mate_pos"),
            tlen.alias("tlen"),
            a["mapq"].alias("mapq"),
            a["nm"].alias("nm"),
            a["read_len"].alias("read_len"),
        )

    return spot.select("run_id", "read_id", F.inline(F.array(mate_row("m1", "m2", 1), mate_row("m2", "m1", 2))))
