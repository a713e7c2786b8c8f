"""Longer sequences assembled from short reads by their shared words.

Reads are cut into words of k bases (k odd); a word and its reverse complement
are one.  Words that overlap by k - 1 bases are joined wherever there is only
one way to go on, which leaves unbranched sequences.

A word is one number, two bits a base, so numbers sort like the words.  It has
two sides, and a side is the number 2 * word + (0 left, 1 right).  At most one
way leads on from a side, so sequences are chains of sides.  Each side learns
the end of its chain and the distance to it by doubling: where a side's target
points to, it points next.  The number of passes is the logarithm of the longest
sequence, and no two open sides share a target, so no pass has a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixbatch.operators.mapping import reverse_complement
from helixbatch.session import materialise

WORD = 31
# Bases of a sequence that are put together at a time.
BLOCK = 4096


def packed(bases: Column) -> Column:
    """Up to 31 of the letters ACGT as one number."""
    return F.conv(F.translate(bases, "ACGT", "0123"), 4, 10).cast("bigint")


def unpacked(number: Column, k: int) -> Column:
    return F.translate(F.lpad(F.conv(number.cast("string"), 10, 4), k, "0"), "0123", "ACGT")


def either_strand(bases: Column) -> Column:
    return F.least(bases, reverse_complement(bases))


def words_by_run(reads: DataFrame, k: int = WORD) -> DataFrame:
    """Each run's words with the least and greatest spot that has them; reads: run_id, spot (a number), seq."""
    at = reads.where(F.length("seq") >= k).select("run_id", "spot", "seq", F.explode(F.sequence(F.lit(1), F.length("seq") - k + 1)).alias("i"))
    found = at.select("run_id", "spot", F.substr("seq", F.col("i"), F.lit(k)).alias("bases")).where(F.col("bases").rlike("^[ACGT]+$"))
    return found.select("run_id", "spot", packed(either_strand(F.col("bases"))).alias("word")).groupBy("word", "run_id").agg(F.min("spot").alias("first"), F.max("spot").alias("last"))


def single_ways(words: DataFrame, k: int = WORD) -> DataFrame:
    """``(side, to)``: where the only way out of a side leads, as the far side of the next word.

    Two sides meet where the last k - 1 bases seen from one are the reverse
    complement of those seen from the other.  They are joined if nothing else
    meets there and they are of different words.  A side whose bases equal
    their own reverse complement also meets itself, so it is never joined.
    """
    text = unpacked(F.col("word"), k)
    sides = words.select(F.col("word"), text.alias("text")).select(
        F.inline(F.array(
            F.struct((2 * F.col("word")).alias("side"), reverse_complement(F.substr("text", F.lit(1), F.lit(k - 1))).alias("out")),
            F.struct((2 * F.col("word") + 1).alias("side"), F.substr("text", F.lit(2), F.lit(k - 1)).alias("out")),
        ))
    )
    back = reverse_complement(F.col("out"))
    meeting = sides.where(F.col("out") != back).select("side", packed(F.least("out", back)).alias("at"), (F.col("out") < back).alias("ahead"))
    pairs = meeting.groupBy("at").agg(
        F.count_if("ahead").alias("n"), F.count_if(~F.col("ahead")).alias("m"), F.max(F.when(F.col("ahead"), F.col("side"))).alias("a"), F.max(F.when(~F.col("ahead"), F.col("side"))).alias("b")
    ).where((F.col("n") == 1) & (F.col("m") == 1) & (F.shiftright("a", 1) != F.shiftright("b", 1)))
    return pairs.select(F.inline(F.array(*(F.struct(F.col(x).alias("side"), F.col(y).bitwiseXOR(F.lit(1).cast("bigint")).alias("to")) for x, y in (("a", "b"), ("b", "a"))))))


def chain_ends(words: DataFrame, ways: DataFrame) -> DataFrame:
    """Per side of every word: the last side of its chain (`to`), the `steps` to it, and whether there is one (`done`).

    Sides in rings are never done; their `least` is the least word of the ring.
    """
    sides = words.select(F.explode(F.array(2 * F.col("word"), 2 * F.col("word") + 1)).alias("side")).join(ways, "side", "left")
    state = materialise(sides.select(
        "side", F.coalesce("to", "side").alias("to"), F.col("to").isNotNull().cast("bigint").alias("steps"), F.col("to").isNull().alias("done"), F.shiftright("side", 1).alias("least"), F.lit(True).alias("changed")
    ), "chains")
    # a pass without change leaves rings only: in a longer chain some side always reaches the end
    while not (state.where("changed").isEmpty() or state.where("NOT done").isEmpty()):
        ahead = state.select(F.col("side").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"), F.col("done").alias("ends"), F.col("least").alias("other"))
        further = state.where("NOT done").join(ahead, "to").select(
            "side", F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done"), F.least("least", "other").alias("least"), (F.col("ends") | (F.col("other") < F.col("least"))).alias("changed")
        )
        state = materialise(state.where("done").withColumn("changed", F.lit(False)).unionByName(further), "chains")
    return state


def placed_words(ends: DataFrame) -> DataFrame:
    """``(word, start, at, turned)``: the chain of each word, its place there, and whether it is read backwards."""
    left = F.col("side").bitwiseAND(1) == 0
    both = ends.groupBy(F.shiftright("side", 1).alias("word")).agg(
        F.min("to").alias("start"), F.max(F.when(left, F.col("to"))).alias("left_end"), F.max(F.when(left, F.col("steps"))).alias("left_steps"), F.max(F.when(~left, F.col("steps"))).alias("right_steps")
    )
    turned = F.col("left_end") != F.col("start")
    return both.select("word", "start", F.when(turned, F.col("right_steps")).otherwise(F.col("left_steps")).alias("at"), turned.alias("turned"))


def spelled(placed: DataFrame, k: int = WORD) -> DataFrame:
    """The sequence of each chain: the first word, then the last base of every further one."""
    text = unpacked(F.col("word"), k)
    text = F.when(F.col("turned"), reverse_complement(text)).otherwise(text)
    pieces = placed.select("start", "ring", F.floor(F.col("at") / BLOCK).alias("block"), "at", F.when(F.col("at") == 0, text).otherwise(F.right(text, F.lit(1))).alias("piece"))

    def joined(order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "piece"))), lambda p: p["piece"]), "").alias("piece")

    return pieces.groupBy("start", "ring", "block").agg(joined("at")).groupBy("start", "ring").agg(joined("block"))


def assemble(reads: DataFrame, k: int = WORD) -> DataFrame:
    """``(sequence, length, runs)`` of every unbranched sequence of words that at least two spots have.

    reads: run_id, spot (a number), seq.  A sequence is given in the strand that
    comes first in the alphabet.  A ring is cut before its least word and starts
    with it.  runs counts the runs that have any of the sequence's words.
    """
    by_run = materialise(words_by_run(reads, k), "words-by-run")
    words = materialise(by_run.groupBy("word").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first != last").select("word"), "words")
    ways = materialise(single_ways(words, k), "ways")
    ends = chain_ends(words, ways)
    placed = placed_words(ends.where("done")).withColumn("ring", F.lit(False))
    rings = ends.where("NOT done").select("side", "least")
    if not rings.isEmpty():
        cut = ways.join(rings, "side").where((F.col("side") != 2 * F.col("least")) & (F.col("to") != 2 * F.col("least") + 1)).select("side", "to")
        opened = chain_ends(rings.select(F.shiftright("side", 1).alias("word")).distinct(), cut)
        placed = placed.unionByName(placed_words(opened).withColumn("ring", F.lit(True)))
    placed = materialise(placed, "placed-words")
    runs = by_run.join(placed, "word").select("start", "run_id").distinct().groupBy("start").agg(F.count("*").alias("runs"))
    sequence = F.when(F.col("ring"), F.col("piece")).otherwise(either_strand(F.col("piece")))
    return spelled(placed, k).join(runs, "start").select(sequence.alias("sequence"), F.length("piece").cast("bigint").alias("length"), "runs")
