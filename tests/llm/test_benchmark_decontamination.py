"""Benchmark search against a plain comparison of all windows; texts are made up for the test."""

import hashlib
import re

import pytest

from helixbatch.llm.benchmark_decontamination import benchmark_overlap, find_benchmark, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    own, hit, found, windows = words(text), set(), set(), {}
    for item, question in items:
        q = words(question)
        n = min(window, len(q))
        for k in range(len(q) - n + 1) if n else ():
            windows.setdefault(tuple(q[k : k + n]), set()).add(item)
    for n in {len(w) for w in windows}:
        for at in range(len(own) - n + 1):
            if ids := windows.get(tuple(own[at : at + n])):
                hit.update(range(at, at + n))
                found |= ids
    return len(own), len(hit), sorted(found)


ITEMS = [(1, "The cat sat on the mat."), (2, "cat sat on the mat today, É1"), (12, "a"), (3, ""), (None, "dog"), (4, None), (1, "The cat sat on the mat.")]
TEXTS = [None, "", "a", "THE cat; sat on the-mat today é1 é1", "the cat the cat sat on the mat the cat sat on the", "mat a mat", "É1", "sat on the", "the cat sat on the mat " * 40]


@pytest.mark.parametrize("block_bytes", [1 << 20, 30])
def test_small_texts(spark, block_bytes):
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(TEXTS + TEXTS[3:5])], "doc_id long, text string, hits string")
    rows = {r.doc_id: r for r in find_benchmark(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), 4, block_bytes).collect()}
    items = [i for i in ITEMS if i[0] is not None]
    assert len(rows) == len(TEXTS) + 2
    for k, t in enumerate(TEXTS + TEXTS[3:5]):
        assert (rows[k].n_words, rows[k].n_hit, rows[k].item_ids) == expected(t, items, 4)
    assert (rows[3].longest_match, rows[3].longest_match_at) == (6, 0)
    assert (rows[4].longest_match, rows[4].longest_match_at) == (6, 2)


def test_whole_tables(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    rows = benchmark_overlap(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        n, hit, found = expected(docs[r.doc_id], items, 13)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    assert any(r.contaminated for r in rows)


def test_removal_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "The cat sat on the mat."), (2, "another text")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    assert [r.doc_id for r in without_benchmark(docs, items).collect()] == [2]
    assert without_benchmark(docs, items.limit(0)).count() == 2
    assert without_benchmark(docs.limit(0), items).columns == ["doc_id", "text"]
