"""Text operators against plain versions of what they compute; all texts here are made up for the test."""

import base64
import hashlib
import itertools
import os
import random
import re
import string
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from helixbatch import session
from helixbatch.llm import compression_bands, cost_packing, edit_dedup, extendible_shards, quality_classifier, repeated_passages, toxicity_chain, warc_archive, wavelet_tokens
from helixbatch.llm.token_ids import PieceEncoder
from helixbatch.session import work_path

LONG = " ".join(f"word{k * k % 977}" for k in range(3000))
ODD = [None, "", " ", "\n\n", "one", "one two", "Ünï<|endoftext|>  x\t\n y 　z", "a" * 5000, LONG, LONG, LONG.replace("word5 ", "other "), LONG[:900] + " end", "same line\nsame line\nsame line"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(k if k != 4 else None, t, None, None, None) for k, t in enumerate(ODD)], SCHEMA).repartition(3)


def documents(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_counts_match_plain_counts(spark, sf0001):
    texts, word = documents(spark, sf0001), re.compile(r"[^\x20\x09-\x0D]+")
    for r in compression_bands.compression_rules(spark, sf0001).collect():
        text = texts[r.doc_id]
        words = word.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often, lines = Counter(windows), [x for x in text.split("\n") if word.search(x)]
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_compression_bands(odd):
    rows = {r.doc_id: r for r in compression_bands.with_compression(odd).collect()}
    assert rows[0].compression_ok and rows[0].n_chunks == 0 and rows[0].lang is None
    assert not rows[7].compression_ok and rows[11].compression_ok


def test_text_of_one_sentence_frame_is_rejected(spark):
    """Advertising made up for the test: one sentence, each time with other names and prices."""
    rng, texts = random.Random(2), []
    for sentences in (12, 25, 60, 100, 400):
        names = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(2 * sentences)]
        texts.append(" ".join(f"Order the very best {a} in {b} today and save up to {rng.randrange(99)} percent on every purchase!" for a, b in zip(names[::2], names[1::2])))
    rows = compression_bands.with_compression(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [(len(r.text), r.ratio) for r in rows if r.compression_ok] == []


def test_random_text_is_rejected_and_prose_stays(spark, data_root):
    """The random texts are made up, at both ends of each length band."""
    rng, texts = random.Random(1), []
    lengths = [least for least, _, _ in compression_bands.BANDS[1:]] + [32768]
    for n in {k for least, after in itertools.pairwise(lengths) for k in (least, after - 1)}:
        dump = base64.b64encode(rng.randbytes(n)).decode()
        kinds = [(160, "\n".join(dump[k : k + 76] for k in range(0, n, 76))), (640, "".join(rng.choices(string.ascii_lowercase + string.digits, k=n))), (1024, "".join(rng.choices(string.ascii_lowercase, k=n)))]
        texts += [text[:n] for least, text in kinds if n >= least]
    rows = compression_bands.with_compression(spark.createDataFrame([(t,) for t in texts], "text string")).where("compression_ok")
    assert [(len(r.text), r.ratio, r.text[:20]) for r in rows.collect()] == []
    good = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality = 1")
    prose = compression_bands.with_compression(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).join(good, "doc_id")
    assert [(r.doc_id, r.lang, r.n_chars, r.ratio) for r in prose.where("not compression_ok").collect()] == []


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pieces_have_the_ids_of_whole_texts(spark, sf0001, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t or "" for t in ODD] + ["don't I'LL \x1c! 5 65 ΑΣ é́ éa", *documents(spark, sf0001).values()]
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    ids, bounds = PieceEncoder(path).encode(texts, None)
    for k, found in enumerate(plain.encode_batch(texts, add_special_tokens=False)):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == found.ids


def test_packing_places_every_id_once(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARIES[0])
    pieces = cost_packing.pack_documents(odd, path, size=256, group_tokens=2000).collect()
    assert sum(p.length for p in pieces) == sum({(p.doc_id, p.doc_tokens): p.doc_tokens for p in pieces}.values())
    sequences = {}
    for p in pieces:
        assert p.length == len(p.ids) > 0 and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 256


def test_wavelet_matrix_answers_like_the_list():
    ids = (np.random.default_rng(1).zipf(1.5, 3000) % 5000).astype(np.uint32)
    matrix, docs, lengths = wavelet_tokens.unpacked(b"".join(wavelet_tokens.packed(ids, np.array([3, 9]), np.array([1000, 2000]))))
    assert (matrix.ids() == ids).all() and docs.tolist() == [3, 9] and lengths.tolist() == [1000, 2000]
    assert [matrix.access(k) for k in range(200)] == ids[:200].tolist()
    for token in (1, 2, 4999, 70000):
        assert matrix.count(token, 100, 2500) == int((ids[100:2500] == token).sum())
        assert [matrix.find(token, k) for k in range(min(9, matrix.count(token)))] == np.flatnonzero(ids == token)[:9].tolist()
    with pytest.raises(IndexError):
        matrix.find(1, 3000)


def test_token_shards_follow_doc_id(spark, odd):
    folder, path = work_path(spark, "test-tokens"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARIES[1])
    rows = sorted(wavelet_tokens.read_token_shards(wavelet_tokens.write_token_shards(odd, folder, path, 3000), folder).collect())
    assert [r.doc_id for r in rows] == [k for k in range(len(ODD)) if k != 4]
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    assert rows[0].n_tokens == 1 and rows[0].ids_crc32 == zlib.crc32(np.array([2], "<u4").tobytes())


def test_shards_fit(spark, odd, sf0001):
    rows = extendible_shards.assign_shards(spark.read.parquet(f"{sf0001}/documents.parquet"), 20_000).collect()
    sizes, most = Counter(), {r.shard: r.shard_bytes for r in rows}
    for r in rows:
        sizes[r.shard] += r.n_bytes
    held = Counter(r.shard for r in rows)
    assert dict(sizes) == most and all(n <= 20_000 or held[s] == 1 for s, n in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert extendible_shards.assign_shards(odd, 100).count() == len(ODD)


@pytest.mark.parametrize("stretch", [8 << 20, 300])
def test_archives_round_trip(spark, stretch):
    inner = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, None), (3, "u", ""), (5, "u", inner), (4, "u", "<p>é</p>"), (6, "u", LONG)]
    folder = work_path(spark, "test-warc")
    files = warc_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), folder)
    rows = {r.page_id: r for r in warc_archive.read_archives(files, folder, stretch).where("page_id is not null").collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload, first = (html or "").encode(), min(p for p, _, h in pages if (h or "") == (html or ""))
        r = rows[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page else ("revisit", first))


def test_archive_inside_a_page_is_no_record(spark, tmp_path):
    inner = warc_archive.page_record(7, "u", b"inner", None)
    # random bytes don't shrink, so the record within them stands in the file as it is
    outer = warc_archive.record("response", {"WARC-Record-ID": "<urn:page:1>"}, b"h\r\n\r\n" + random.Random(1).randbytes(40000) + inner + random.Random(2).randbytes(40000))
    last = warc_archive.page_record(3, "u", b"last", None)
    (tmp_path / "f").write_bytes(outer + last)
    size = len(outer + last)
    assert [c["page_id"] for c in warc_archive.candidates(str(tmp_path), "f", 0, size)] == [1, 7, 3]
    files = spark.createDataFrame([("f", size)], "file string, bytes long")
    for stretch in (1000, 1 << 20):
        assert sorted(r.page_id for r in warc_archive.read_archives(files, str(tmp_path), stretch).collect()) == [1, 3]


def test_token_ranks_are_small_and_stored():
    ids = np.random.Generator(np.random.PCG64(1)).integers(0, 50000, 20000).astype(np.uint32)
    matrix, _, _ = wavelet_tokens.unpacked(b"".join(wavelet_tokens.packed(ids, np.array([1]), np.array([len(ids)]))))
    assert sum(r.nbytes for r in matrix.ranks) < sum(p.nbytes for p in matrix.planes) / 4
    assert (matrix.ids() == ids).all() and [matrix.access(k) for k in (0, 511, 512, 513, 19999)] == ids[[0, 511, 512, 513, 19999]].tolist()
    token = int(ids[700])
    places = np.flatnonzero(ids == token).tolist()
    assert [matrix.find(token, k) for k in range(len(places))] == places and matrix.count(token, 0, 701) == sum(p <= 700 for p in places)


@pytest.mark.parametrize("group", [4096, 2])
def test_repeated_bytes(spark, odd, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    seen, expected = set(), {}
    for doc, text in enumerate(ODD):
        data, cut = (text or "").encode(), set()
        for k in range(len(data) - 99) if doc != 4 else ():
            cut.update(range(k, k + 100) if data[k : k + 100] in seen else ())
            seen.add(data[k : k + 100])
        expected[doc] = bytes(b for k, b in enumerate(data) if k not in cut)
    rows = repeated_passages.without_repeats(odd).collect()
    assert {4 if r.doc_id is None else r.doc_id: bytes(r.kept) for r in rows} == expected
    assert repeated_passages.without_repeats(odd.limit(0)).count() == 0


@pytest.mark.parametrize("group", [4096, 1])
def test_repeated_rows_keep_their_text(spark, monkeypatch, group):
    """The texts are made up; document 1 stands in the table three times, document 2 has two texts."""
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    one, two, other = LONG[:700], LONG[5000:5600], LONG[9000:9800]
    rows = [(1, one), (1, one), (2, two), (2, other), (3, one[200:500] + two[:300]), (1, one)]
    for parts in (1, 6):
        found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
        assert sorted((r.doc_id, r.text) for r in found) == sorted([*rows[:4], (3, ""), (1, one)])


def test_no_window_holds_all_places_of_an_anchor(spark, monkeypatch):
    """A window by anchor would bring every place of a common line into one task."""
    plans, write = [], repeated_passages.materialise
    monkeypatch.setattr(repeated_passages, "materialise", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or write(df, name))
    texts = spark.createDataFrame([(1, 2, LONG)], "doc_id long, text_hash long, text string")
    repeated_passages.repeated_stretches(texts).count()
    assert plans and not [p for p in plans if re.search(r"Window .*\[anchor#", p)]


def test_near_copies(spark, odd, sf0001):
    classes = {r.doc_id: r.class_id for r in edit_dedup.near_copy_classes(odd).where("doc_id is not null").collect()}
    assert classes[8] == classes[9] == classes[10] == 8 and classes[11] == 11 and classes[0] == 0
    kept = sorted(r.doc_id for r in edit_dedup.without_near_copies(odd).where("doc_id is not null").collect())
    assert kept == [0, 1, 2, 3, 5, 6, 7, 8, 11, 12]
    assert edit_dedup.without_near_copies(odd.limit(0)).count() == 0


def test_near_copies_among_texts_with_much_in_common(spark):
    """Made-up texts of 100 shingles share 85, which is too few; some pairs share 5 more and are near-copies."""
    common, texts = " ".join(f"common{k}" for k in range(89)), []
    for k in range(1200):
        pair = k % 600 if k % 600 < 60 else k + 1000
        texts.append(f"{common} {' '.join(f'pair{pair}x{i}' for i in range(5))} {' '.join(f'own{k}x{i}' for i in range(10))}")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    items = [edit_dedup.shingles(d, np.array([0, len(d)]))[0] for d in data]
    links = {(a, b) for a in range(len(texts)) for b in range(a) if len(np.intersect1d(items[a], items[b], assume_unique=True)) >= 89}
    assert links == {(k + 600, k) for k in range(60)}
    expected = {k: k for k in range(len(texts))} | dict(links)
    assert {r.doc_id: r.class_id for r in edit_dedup.near_copy_classes(rows).collect()} == expected


def test_alignment_keeps_order():
    a = np.arange(100, dtype=np.uint64)
    assert edit_dedup.aligned(a, a, 0.8) == 1 and edit_dedup.aligned(a, np.roll(a, 50), 0.8) == 0
    b = np.concatenate([a[:40], a[42:44], a[40:42], a[44:]])
    assert edit_dedup.aligned(a, b, 0.8) == pytest.approx(98 / 102)


def test_held_out_quality(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = quality_classifier.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out")
    right = rows.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert all(r.right > 0.9 for r in right)


def test_held_out_toxicity(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity_chain.score_toxicity(docs.select("doc_id", "text"), labels, ["toxic"], F.col("doc_id") % 4 != 0, kinds=2)
    rows = rows.join(labels, "doc_id").where("doc_id % 4 = 0").groupBy("toxic").agg(F.avg((F.col("toxicity_toxic") >= 0.5).cast("int")).alias("found")).collect()
    found = {r.toxic: r.found for r in rows}
    assert found[1] > 0.75 and found[0] < 0.03


def test_kinds_of_toxic_documents_are_found():
    """Made-up rows of two kinds that share one input."""
    rng = np.random.default_rng(4)
    kind = rng.integers(0, 3, 200)
    inputs = np.zeros((200, 9), np.float32)
    for k in (1, 2):
        inputs[kind == k, 4 * k - 4 : 4 * k] = rng.random(((kind == k).sum(), 4)) < 0.7
    inputs[kind > 0, 8] = 1
    found = toxicity_chain.grouped(inputs, (kind > 0).astype(int), 2)
    assert (found.sum(1) == (kind > 0)).all()
    same = (found[:, 0] == (kind == 1))[kind > 0].mean()
    assert max(same, 1 - same) > 0.95
    assert not toxicity_chain.grouped(inputs, np.zeros(200), 2).any()


def test_models_without_labels(spark, odd):
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.quality_score for r in quality_classifier.score_quality(odd, empty).collect()} == {0.5}
    assert {r.toxicity_toxic for r in toxicity_chain.score_toxicity(odd, empty, ["toxic"]).collect()} == {0.5}


def test_other_columns_come_back_unchanged(spark, sf0001):
    """Columns named like those that operators use on their way."""
    names = ["text_hash", "first_id", "spans", "cut_id", "cut_hash", "n_words", "hits", "quality_score", "removed", "kept", "N_Bytes"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = session.materialise(stage(spark, docs, sf0001), "test-stage")
        rows = docs.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in rows}


def test_labels_of_missing_documents_change_nothing(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", "quality")
    foreign = spark.range(10**9, 10**9 + 50000).select(F.col("id").alias("doc_id"), F.lit(1).cast(labels.schema["quality"].dataType).alias("quality"))
    scores = [{r.doc_id: r.quality_score for r in quality_classifier.score_quality(documents, rows).collect()} for rows in (labels, labels.union(foreign))]
    assert scores[0] == scores[1]


SHIPPED = """
import sys
sys.path.insert(0, sys.argv[1])  # for this process only: the tasks' Python doesn't find the package
from pyspark.sql import SparkSession
from helixbatch.llm.benchmark_decontamination import find_benchmark
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
text = " ".join(f"w{k}" for k in range(20))
found = find_benchmark(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(5, text)], "item_id long, text string"))
print("hit", found.first().n_hit)
"""


def test_search_runs_where_the_package_is_not_installed(tmp_path):
    package = os.path.dirname(os.path.dirname(os.path.abspath(session.__file__)))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SHIPPED, package], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert "hit 20" in out.stdout, out.stderr[-2000:]
