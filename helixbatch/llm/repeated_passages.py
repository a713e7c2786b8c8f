"""Removal of passages that occur earlier in the corpus, by sorting suffixes.

A byte goes if a string of 100 bytes over it also starts earlier, in the same
document or in one with a smaller doc_id.  Different texts with one doc_id are
ordered by their hash; an exactly repeated row is the same text, not a later
one.  Sorting all suffixes of a corpus
would move every text a hundred times, so the work is narrowed first:

1. Every string of 100 bytes contains several strings of 40 and picks the one
   with the smallest hash, its anchor.  Equal strings pick equal anchors, and
   neighbours mostly share one, so there is an anchor per 30 bytes or so.
   Anchors whose whole surroundings occur earlier are repeats at once.
2. What is left are anchors with different surroundings: the ends of copied
   passages, and edits.  Their suffixes are sorted by the deep-shallow method:
   multikey quicksort, eight bytes at a time, orders them to a shallow depth;
   groups that still agree go into blind tries, which look only at the places
   where their strings branch.  Suffixes in one leaf are equal to the end.

Copies within a task are combined before anything is exchanged, and an anchor
with very many surroundings is dealt out to several tasks, whose remaining
strings are then compared by hash; no task holds all places of a passage.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.given_columns import set_aside
from helixbatch.llm.text_arrays import SpanHashes, flat_bytes, mix, text_slices
from helixbatch.session import materialise

LENGTH = 100
ANCHOR = 40
#: Eight-byte words that multikey quicksort looks at before blind tries take over.
SHALLOW = 2
#: The most surroundings of one anchor that a task sorts together.
GROUP = 4096
SLICE_BYTES = 2 << 20
HIGH = np.uint64(0xFFFFFFFF00000000)
LOW = np.uint64(0xFFFFFFFF)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of LENGTH bytes: place, first and last string that picks it, text, hash, hash of the surroundings."""
    reach = LENGTH - ANCHOR
    nothing = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return nothing, nothing, nothing, nothing, nothing, nothing
    hashes = SpanHashes(data)
    keys = (hashes.sums[ANCHOR:] - hashes.sums[:-ANCHOR]) * hashes.inverse[: len(data) - ANCHOR + 1]
    keys ^= keys >> np.uint64(31)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    least, span = (keys & HIGH) | np.arange(len(keys), dtype=np.uint64), 1
    while 2 * span <= reach + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span <= reach:
        least = np.minimum(least[: len(least) - (reach + 1 - span)], least[reach + 1 - span :])
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    strings = np.flatnonzero(np.arange(len(least)) + LENGTH <= ends)
    picked = (least[strings] & LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(picked, prepend=-1))
    at, first, last = picked[new], strings[new], strings[np.append(new[1:], len(strings))[: len(new)] - 1]
    text = np.searchsorted(offsets, at, "right") - 1
    start, end = np.maximum(offsets[text], at - reach), np.minimum(offsets[text + 1], at + LENGTH)
    around = mix(hashes.of(start, end) + ((at - start) * 256 + end - at).astype(np.uint64))
    return at, first, last, text, mix(keys[at]).view(np.int64), around.view(np.int64)


def joined_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching stretches of a document as one; sorted by document and start."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    group = np.cumsum(np.append(0, doc[1:] != doc[:-1]))
    reach = np.maximum.accumulate(end + group * (1 << 40)) - group * (1 << 40)
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1]))
    heads = np.flatnonzero(new)
    return doc[heads], start[heads], np.maximum.reduceat(end, heads)


def numbered(doc: np.ndarray, text_hash: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each row's text, in order of doc_id and hash, and a row for each number."""
    order = np.lexsort((text_hash, doc))
    new = np.append(True, (doc[order[1:]] != doc[order[:-1]]) | (text_hash[order[1:]] != text_hash[order[:-1]]))[: len(order)]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, order[new]


def anchor_rows(documents: DataFrame) -> DataFrame:
    """Anchors by doc_id and text_hash, and stretches that a task already knows as repeats.

    An anchor's place holds its byte and how far before it the first and last
    string start; copies counts the places in the task that it stands for.  A
    known repeat has no surroundings; its place holds start and end.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, limit=SLICE_BYTES):
            at, first, last, text, key, around = anchors(data, offsets)
            ids, hashes = rows.column("doc_id").to_numpy(), rows.column("text_hash").to_numpy()
            numbers, heads = numbered(ids, hashes)
            once = heads[numbers[text]] == text  # a repeated row has nothing of its own
            at, first, last, text, key, around = (x[once] for x in (at, first, last, text, key, around))
            doc, begin = numbers[text], offsets[text]
            order = np.lexsort((at - begin, doc, around))
            same = np.append(False, around[order[1:]] == around[order[:-1]])[: len(order)]
            again, new = order[same], order[~same]
            known, start, end = joined_runs(doc[again], (first - begin)[again], (last - begin)[again] + LENGTH)
            place = ((at - begin) << 12) | ((at - first) << 6) | (at - last)
            copies = np.diff(np.append(np.flatnonzero(~same), len(order)))
            row = heads[np.concatenate([doc[new], known])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([key[new], mix((ids[heads[known]] * 31 + start).astype(np.uint64)).view(np.int64)])),
                    pa.array(np.concatenate([around[new], np.zeros(len(known), np.int64)]), mask=np.arange(len(new) + len(known)) >= len(new)),
                    pa.array(ids[row]),
                    pa.array(hashes[row]),
                    pa.array(np.concatenate([place[new], (start << 32) | end])),
                    pa.array(np.concatenate([copies, np.zeros(len(known), np.int64)])),
                ],
                names=["anchor", "around", "doc_id", "text_hash", "place", "copies"],
            )

    return documents.mapInArrow(find, "anchor long, around long, doc_id long, text_hash long, place long, copies long")


def equal_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings of LENGTH bytes inside their groups; return the order and, in that order, a number per distinct string."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(data)]
    steps = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    order = np.argsort(groups, kind="stable")
    group = groups[order]
    # shallow: multikey quicksort; each group is split by its next word, equal parts go one word deeper
    for step in steps[:SHALLOW]:
        word = words[starts[order] + step]
        by = np.lexsort((word, group))
        order, word, group = order[by], word[by], group[by]
        group = np.cumsum(np.append(False, (group[1:] != group[:-1]) | (word[1:] != word[:-1])))
    # deep: blind tries; a node knows only the next place where its strings differ from its first one
    open_ = np.arange(len(order))
    while len(open_):
        own = group[open_]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        size = np.diff(np.append(heads, len(own)))
        open_ = open_[np.repeat(size > 1, size)]
        heads, size = np.cumsum(size[size > 1]) - size[size > 1], size[size > 1]
        if not len(open_):
            break
        at = starts[order[open_]]
        leader = np.repeat(at[heads], size)
        branch = np.full(len(at), len(steps))
        left = np.arange(len(at))
        for k in range(SHALLOW, len(steps)):
            differs = words[at[left] + steps[k]] != words[leader[left] + steps[k]]
            branch[left[differs]] = k
            left = left[~differs]
        node = np.minimum.reduceat(branch, heads)
        splits = np.repeat(node < len(steps), size)
        open_, at, own = open_[splits], at[splits], group[open_[splits]]
        word = words[at + np.array([*steps, 0])[np.repeat(node, size)[splits]]]
        by = np.lexsort((word, own))
        order[open_] = order[open_[by]]
        word = word[by]
        # new numbers lie between those of the neighbouring groups
        rank = np.zeros(len(order), np.int64)
        rank[open_[1:]] = (own[1:] == own[:-1]) & (word[1:] != word[:-1])
        group = np.cumsum(np.append(False, group[1:] != group[:-1]) | (rank > 0))
    return order, group


def sorted_repeats(pieces: DataFrame) -> DataFrame:
    """Sort the suffixes around anchors: stretches that repeat an earlier one, and what other tasks must compare.

    pieces: anchor, part, parts, doc_id, text_hash, place, piece (the bytes around it) and
    start (of the piece in its document).  Rows returned have a string's hash
    where an anchor was dealt to several tasks.
    """

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = flat_bytes(rows.column("piece").combine_chunks())
        ids, hashes, place, begin, parts = (rows.column(c).to_numpy() for c in ("doc_id", "text_hash", "place", "start", "parts"))
        doc, heads = numbered(ids, hashes)
        at, before, after = place >> 12, (place >> 6) & 63, place & 63
        count = before - after + 1
        own = np.repeat(np.arange(len(doc)), count)
        shift = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
        start = (at - before)[own] + shift
        anchor, part = rows.column("anchor").to_numpy(), rows.column("part").to_numpy()
        group = np.cumsum(np.append(False, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])))
        starts = offsets[own] + start - begin[own]
        order, leaf = equal_suffixes(data, starts, group[own] * 64 + at[own] - start)
        by = np.lexsort((start[order], doc[own[order]], leaf))
        order, leaf = order[by], leaf[by]
        same = (leaf[1:] == leaf[:-1]) & (doc[own[order[1:]]] == doc[own[order[:-1]]]) & (start[order[1:]] == start[order[:-1]])
        once = np.append(True, ~same)[: len(order)]  # a repeated row brings the same strings again
        order, leaf = order[once], leaf[once]
        repeat = np.append(False, leaf[1:] == leaf[:-1])
        again, first = order[repeat], order[~repeat]
        found = joined_runs(doc[own[again]], start[again], start[again] + LENGTH)
        rest = first[parts[own[first]] > 1]
        keys = SpanHashes(data).of(starts[rest], starts[rest] + LENGTH).view(np.int64)
        columns = [np.concatenate(c) for c in zip(found, (doc[own[rest]], start[rest], start[rest] + LENGTH), strict=True)]
        row = heads[columns[0]]
        return pa.RecordBatch.from_arrays([*map(pa.array, (ids[row], hashes[row], *columns[1:])), pa.array(np.append(np.zeros(len(found[0]), np.int64), keys), mask=np.arange(len(columns[0])) < len(found[0]))], names=["doc_id", "text_hash", "start", "end", "string"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            anchor, part = rows.column("anchor").to_numpy(), rows.column("part").to_numpy()
            last = np.flatnonzero((anchor != anchor[-1]) | (part != part[-1])) if len(anchor) else np.zeros(0, np.int64)
            cut = int(last[-1]) + 1 if len(last) else 0
            held = rows.slice(cut)
            if cut:
                yield repeats(rows.slice(0, cut))
        if held is not None and held.num_rows:
            yield repeats(held)

    return pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(sort, "doc_id long, text_hash long, start long, end long, string long")


def cut_pieces(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes around each place: the columns of `places`, piece, and its start in the document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            wanted = rows.column("places")
            flat, own = wanted.flatten(), np.repeat(np.arange(rows.num_rows), wanted.value_lengths().to_numpy())
            fields = {f.name: flat.field(k) for k, f in enumerate(flat.type)}
            at = (fields["place"].to_numpy() >> 12) + offsets[own]
            start, end = np.maximum(offsets[own], at - LENGTH + ANCHOR), np.minimum(offsets[own + 1], at + LENGTH)
            plain = data.tobytes()
            pieces = pa.array([plain[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*fields.values(), *(rows.column(c).take(pa.array(own)) for c in ("doc_id", "text_hash")), pieces, pa.array(start - offsets[own])], names=[*fields, "doc_id", "text_hash", "piece", "start"])

    grouped = places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "part", "parts", "place")).alias("places"))
    return documents.join(grouped, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "places").mapInArrow(cut, "anchor long, part long, parts long, place long, doc_id long, text_hash long, piece binary, start long")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """Stretches of bytes that occur earlier: doc_id, text_hash, start, end; they may overlap."""
    found = anchor_rows(documents)
    # most anchors stand in one place only, and go no further
    shared = found.groupBy("anchor").agg(F.sum("copies").alias("held")).where("held > 1")
    rows = materialise(found.drop("copies").join(shared, "anchor", "left").where("around is null or held is not null").drop("held"), "passage-anchors")
    string = F.struct("doc_id", "text_hash", "place")
    firsts = rows.where("around is not null").groupBy("anchor", "around").agg(F.min(string).alias("first"))
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    known = rows.join(firsts, ["anchor", "around"], "left").where(F.col("around").isNull() | (string != F.col("first"))).select(
        "doc_id",
        "text_hash",
        F.expr("if(around is null, shiftright(place, 32), shiftright(place, 12) - (shiftright(place, 6) & 63))").alias("start"),
        F.expr(f"if(around is null, place & 4294967295, shiftright(place, 12) - (place & 63) + {LENGTH})").alias("end"),
    )
    parts = F.ceil(F.col("n") / GROUP)
    places = firsts.join(mixed, "anchor").select("anchor", "n", "first.*")
    places = places.select("anchor", F.pmod(F.xxhash64("doc_id"), parts).alias("part"), parts.alias("parts"), "doc_id", "text_hash", "place")
    found = materialise(sorted_repeats(cut_pieces(documents, places)), "passage-repeats")
    first = Window.partitionBy("string").orderBy("doc_id", "text_hash", "start")
    across = found.where("string is not null").withColumn("row", F.row_number().over(first)).where("row > 1")
    return known.union(found.where("string is null").select("doc_id", "text_hash", "start", "end")).union(across.select("doc_id", "text_hash", "start", "end"))


#: The columns that cutting repeats adds.
CUT = ("n_bytes", "removed", "kept")


def without_repeats(documents: DataFrame) -> DataFrame:
    """`documents` with repeated bytes cut out of the text, and what was cut.

    documents: doc_id, text and other columns, which are kept.  Added: n_bytes
    (before), removed (start and end of each removed stretch, one after the
    other), kept (the remaining bytes).  text is `kept` as a string, in which
    a character that was cut in two becomes a replacement character.  A null
    text stays null and has no bytes.  Rows without doc_id are left as they
    are and compared with nothing.  Rows with the same doc_id and text get the
    same cuts and do not count as repeats of each other.
    """
    documents = documents.drop(*CUT)
    compared = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").where("doc_id is not null and text is not null")
    spans = repeated_stretches(compared).groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows, given = set_aside(documents, spans.columns)
    rows = rows.join(spans, (F.col("doc_id") == F.col("cut_id")) & (F.xxhash64("text") == F.col("cut_hash")), "left")

    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            plain, texts, removed, kept = data.tobytes(), rows.column("text").to_pylist(), [], []
            spans, columns = rows.column(rows.num_columns - 1), rows.columns[:-1]
            flat = spans.flatten()
            own = np.repeat(np.arange(rows.num_rows), spans.value_lengths().fill_null(0).to_numpy())
            own, start, end = joined_runs(own, flat.field(0).to_numpy(), np.minimum(flat.field(1).to_numpy(), np.diff(offsets)[own]))
            cuts = np.searchsorted(own, np.arange(rows.num_rows + 1))
            for k, (a, b) in enumerate(itertools.pairwise(offsets.tolist())):
                edges = np.column_stack([start, end])[cuts[k] : cuts[k + 1]].ravel().tolist()
                removed.append(edges)
                points = [0, *edges, b - a]
                kept.append(b"".join(plain[a + x : a + y] for x, y in zip(points[::2], points[1::2], strict=True)))
                if edges:
                    texts[k] = kept[-1].decode("utf-8", "replace")
            columns[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(offsets)), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())], names=[*names, *CUT])

    shape = documents.select("*", F.lit(0).cast("long").alias("n_bytes"), F.expr("cast(null as array<long>)").alias("removed"), F.expr("cast(null as binary)").alias("kept")).schema
    return rows.select(*given, F.col("spans").alias(" spans")).mapInArrow(cut, shape)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs earlier, and a checksum of what remains."""
    rows = without_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    lengths = F.aggregate("removed", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")), lambda a, x: F.struct((a["sum"] + a["sign"] * x).alias("sum"), (-a["sign"]).alias("sign")), lambda a: a["sum"])
    return rows.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.expr("cast(size(removed) div 2 as long)").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
