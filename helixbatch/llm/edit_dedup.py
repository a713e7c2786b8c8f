"""Near-copies by order MinHash.

A text is a sequence of five-word shingles, and a repeated shingle carries the
number of its occurrence.  A sketch takes the three shingles with the smallest
hashes and lists them in the order of the text, so two texts share it only if
they have the same shingles in the same order; unlike a plain MinHash it tells
an edited copy from a reordered one.  Each of 16 sketches with its own hash
function is a bucket.  Texts whose aligned shingles make up 0.8 of all have
one sketch in two in common, and miss all 16 about once in 50,000 pairs.

In a bucket every text is compared with one pivot, the text that shares most
buckets with most others, and with its neighbours when the bucket is ordered
by other sketches, which puts near-copies side by side even among many texts
that only share a common passage.  This joins most near-copies with at most 3 n
comparisons for a bucket of n texts.

Where a bucket still holds more than one class, all pairs of different classes
are decided.  With the shingles of both texts ordered from the rarest on, the
first common one must leave enough others behind it for the pair to be
near-copies.  Only pairs that meet this bound are aligned; no other pair can be
near-copies, however many texts share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value
from helixbatch.llm.components import components
from helixbatch.llm.given_columns import set_aside
from helixbatch.llm.text_arrays import BASE, LETTERS, LOWER_VALUES, SpanHashes, flat_bytes, mix, owners, run_hashes, text_slices, word_spans
from helixbatch.session import materialise

SHINGLE = 5
SKETCHES = 16
PICKED = 3
SIMILARITY = 0.8
#: The most texts of a bucket that are ordered together, about.
PART = 4096


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingles of each text, in order, and their n + 1 bounds.

    Words are runs of letters and digits without case.  A text of fewer words
    than a shingle has one shingle of all its words.
    """
    starts, ends, bounds = word_spans(data, offsets, LETTERS)
    words, own, counts = SpanHashes(data, LOWER_VALUES).of(starts, ends), owners(bounds), np.diff(bounds)
    runs = run_hashes(words, size)
    whole = np.flatnonzero(own[: len(runs)] == own[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    single = np.array([mix(np.array([sum(int(w) * BASE**k for k, w in enumerate(words[bounds[d] : bounds[d + 1]])) & (2**64 - 1)], np.uint64))[0] for d in short], np.uint64)
    text = np.concatenate([own[whole], short])
    order = np.argsort(text, kind="stable")
    text, found = text[order], np.concatenate([runs[whole], single])[order]
    keys = found ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(keys)]
    places = np.arange(len(keys))
    times = np.empty(len(keys), np.uint64)
    times[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mix(found + times * np.uint64(BASE)), np.searchsorted(text, np.arange(len(offsets)))


def order_sketches(items: np.ndarray, bounds: np.ndarray, sketches: int = SKETCHES, picked: int = PICKED) -> np.ndarray:
    """For each text that has items, and each sketch, a hash of its `picked` smallest items in text order."""
    filled = np.flatnonzero(np.diff(bounds))
    heads, own = bounds[filled], np.repeat(np.arange(len(filled)), np.diff(bounds)[filled])
    out = np.zeros((len(filled), sketches), np.uint64)
    top = np.uint64(2**64 - 1)
    for s in range(sketches):
        values = (items ^ np.uint64((s + 1) * BASE & (2**64 - 1))) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        places = np.full((len(filled), picked), len(items))
        for k in range(picked):
            least = np.minimum.reduceat(values, heads)
            at = np.flatnonzero(values == least[own])
            at = at[values[at] != top]
            places[own[at], k] = at
            values[at] = top
        chosen = np.append(items, np.uint64(0))[np.sort(places, axis=1)]
        key = np.full(len(filled), s + 1, np.uint64)
        for k in range(picked):
            key = mix(key * np.uint64(BASE) + chosen[:, k])
        out[:, s] = key
    return out


def sketched(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, node (of the words; null if there are none) and the sketches of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            items, bounds = shingles(data, offsets)
            filled = np.diff(bounds) > 0
            keys = order_sketches(items, bounds)
            places = 1 + np.arange(len(items)) - np.repeat(bounds[:-1], np.diff(bounds))
            sums = np.append(np.uint64(0), np.cumsum(items * mix(places.astype(np.uint64))))
            nodes = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled * SKETCHES)), pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.array(nodes, mask=~filled), lists], names=["doc_id", "text_hash", "node", "sketches"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(sketch, "doc_id long, text_hash long, node long, sketches array<long>")


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that the best alignment of two texts has in common, as a share of all; 0 if that is below `least`.

    The alignment is looked for in a band as wide as `least` allows.  Where the
    common shingles stand in the same order in both texts, they are it.
    """
    total = len(a) + len(b)
    need = least * total / (1 + least) - 1e-9
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = len(at_a)
    if common < need:
        return 0.0
    at_b = at_b[np.argsort(at_a)]
    if (np.diff(at_b) < 0).any():
        band = int(total - 2 * need) + 1
        row = np.zeros(2 * band + 2, np.int64)  # row[k]: best up to a[:i], b[:i + k - band]
        padded = np.concatenate([np.zeros(band + 1, b.dtype), b, np.zeros(band + 1 + max(0, len(a) - len(b)), b.dtype)])
        columns = np.arange(2 * band + 1) - band
        for i, item in enumerate(a):
            inside = (i + columns >= 0) & (i + columns < len(b))
            step = row[:-1] + ((padded[i + 1 : i + 2 * band + 2] == item) & inside)
            row[:-1] = np.maximum.accumulate(np.maximum(step, row[1:]))
        common = int(row[:-1].max())
    share = common / (total - common)
    return share if share >= least - 1e-9 else 0.0


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs a, b of nodes whose texts align to `least` or more."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text_a"):
            left, cuts = shingles(data, offsets)
            right, others = shingles(*flat_bytes(rows.column("text_b")))
            good = [aligned(left[cuts[k] : cuts[k + 1]], right[others[k] : others[k + 1]], least) > 0 for k in range(rows.num_rows)]
            yield rows.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(align, "a long, b long")


def possible_pairs(texts: DataFrame, least: float) -> DataFrame:
    """All pairs a, b of texts in different classes that can have `least` of their shingles in common.

    texts: node, class, text.  Shingles are ordered by how many texts have
    them.  If the first common shingle of two texts has fewer shingles behind
    it in either text than near-copies have in common, they are none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            items, bounds = shingles(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("node"), rows.column("class"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(items.view(np.int64)))], names=["node", "class", "items"])

    lists = materialise(texts.select("node", "class", "text").mapInArrow(cut, "node long, class long, items array<long>"), "left-shingles")
    items = lists.select("node", "class", F.size("items").alias("n"), F.explode("items").alias("item"))
    often = items.groupBy("item").agg(F.count("*").alias("often"), (F.min("class") != F.max("class")).alias("across")).where("often > 1")
    ordered = items.join(often, "item").groupBy("node", "class", "n").agg(F.sort_array(F.collect_list(F.struct("often", "item", "across"))).alias("shared"))
    # `rest`: the shingles from this one on; those of a single text come first and are not listed
    ordered = ordered.select("node", "class", "n", F.size("shared").alias("size"), F.posexplode("shared").alias("at", "one"))
    ordered = ordered.select("node", "class", "n", F.col("one.item").alias("item"), (F.col("size") - F.col("at")).alias("rest"), "one.across")
    ordered = materialise(ordered.where(F.col("across") & (F.col("rest") >= least * F.col("n") - 1e-6)).drop("across"), "left-items")
    # the shorter text of a pair has at least as many in common as two texts of its length
    short = ordered.where(F.col("rest") >= 2 * least / (1 + least) * F.col("n") - 1e-6)
    need = least / (1 + least) * (F.col("s.n") + F.col("l.n")) - 1e-6
    longer = F.struct("s.n", "s.node") < F.struct("l.n", "l.node")
    pairs = short.alias("s").join(ordered.alias("l"), (F.col("s.item") == F.col("l.item")) & (F.col("s.class") != F.col("l.class")) & longer & (F.least("s.rest", "l.rest") >= need))
    return pairs.select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b")).distinct()


def joined_texts(documents: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The class of each text that shares a bucket with another: node, component."""
    members = sketches.where("node is not null").groupBy("node").agg(F.first("sketches").alias("sketches"), F.min(F.struct("doc_id", "text_hash")).alias("row"))
    orders = [F.struct(*(F.element_at("sketches", (F.col("at") + d) % SKETCHES + 1).alias(f"s{d}") for d in ahead)) for ahead in ((1, 2, 3), (5, 7, 11))]
    buckets = members.select("node", "sketches", F.posexplode("sketches").alias("at", "bucket"))
    buckets = buckets.select("node", "bucket", *(o.alias(f"order_{k}") for k, o in enumerate(orders)))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = materialise(buckets.join(shared, "bucket"), "sketch-buckets")
    # the text that shares most buckets with most others stands closest to them all
    weight = materialise(buckets.groupBy("node").agg(F.sum("size").alias("weight")), "sketch-weights")
    pivots = buckets.select("bucket", "node").join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("other"))
    pairs = buckets.select("bucket", "node").join(pivots, "bucket").select("node", "other")
    for k in range(len(orders)):
        # texts next to each other agree in the first of these sketches, so a large bucket is cut by it
        part = F.pmod(F.col(f"order_{k}")[f"s{(1, 5)[k]}"], F.ceil(F.col("size") / PART))
        beside = Window.partitionBy("bucket", part).orderBy(f"order_{k}", "node")
        pairs = pairs.union(buckets.select("node", F.lag("node").over(beside).alias("other")))
    pairs = pairs.where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    rows = members.join(weight, "node").select("node", "row.doc_id", "row.text_hash")
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    texts = keyed.alias("d").join(rows.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_hash") == F.col("r.text_hash")))
    texts = materialise(texts.select("node", "text").dropDuplicates(["node"]), "sketch-texts")
    classes = components(verified(materialise(pairs, "near-pairs"), texts, least))
    classes = materialise(texts.select("node").join(classes, "node", "left").select("node", F.coalesce("component", "node").alias("class")), "near-classes")
    # buckets that hold several classes may hide near-copies that were not compared yet
    buckets = buckets.select("bucket", "node").join(classes, "node")
    mixed = buckets.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    left = buckets.join(mixed, "bucket").select("node", "class").distinct()
    found = verified(materialise(possible_pairs(texts.join(left, "node"), least), "left-pairs"), texts, least)
    ends = [classes.select(F.col("node").alias(end), F.col("class").alias(f"class_{end}")) for end in "ab"]
    joined = components(found.join(ends[0], "a").join(ends[1], "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    return classes.join(joined.withColumnRenamed("node", "class"), "class", "left").select("node", F.coalesce("component", "class").alias("component"))


def near_copy_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Each document's class of near-copies: doc_id, text_hash, class_id, first.

    Two texts are near-copies if the five-word shingles that they have in
    common in the same order make up `least` of all their shingles; a class
    holds all that such pairs connect.  class_id is its smallest doc_id;
    `first` marks that document's row.  Case and punctuation do not count.  A
    text without words, or null, is a class of its own.  Repeated rows are in
    one class and are all marked if they are first.
    """
    sketches = materialise(sketched(documents), "sketches")
    classes = joined_texts(documents, sketches, least)
    rows = sketches.drop("sketches").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    firsts = rows.where("component is not null").groupBy("component").agg(F.min(order).alias("least"))
    rows = rows.join(firsts, "component", "left")
    return rows.select("doc_id", "text_hash", F.when(F.col("least").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("class_id"), (F.col("least").isNull() | (order == F.col("least"))).alias("first"))


def without_near_copies(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """`documents` with one row of each class of near-copies, that with the smallest doc_id."""
    firsts = near_copy_classes(documents, least).where("first").select(F.col("doc_id").alias("first_id"), "text_hash").distinct()
    rows, given = set_aside(documents, firsts.columns)
    rows = rows.withColumn("text_hash", F.xxhash64("text")).join(firsts, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    return rows.dropDuplicates(["text_hash", "first_id"]).select(*given)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id among its near-copies."""
    return near_copy_classes(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select("doc_id", "class_id")


ship_by_value(__name__)
