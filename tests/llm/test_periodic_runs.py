"""Periodic runs against a plain search; the texts are made up for the test."""

import random
import re

import numpy as np
import pytest

from helixbatch.llm.periodic_runs import find_runs, run_report, with_runs


def plain_runs(words):
    """Every longest run with its smallest period, found by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period) and end > at:
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def repetitive(rng, n, kinds):
    words = []
    while len(words) < n:
        part = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40]))]
        words += part * rng.choice([1, 1, 2, 3, 5, 8])
    return words[:n]


@pytest.mark.parametrize("kinds", [1, 2, 3, 50])
def test_runs_match_plain_search(kinds):
    rng = random.Random(kinds)
    for n in [0, 1, 23, 24, 25, 60, 150, 400] * 15:
        words = repetitive(rng, n, kinds)
        assert [tuple(r) for r in find_runs(np.array(words, np.uint64)).tolist()] == plain_runs(words)


def test_documents(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t ", "a", "x " * 24, "x " * 23, "é ü\n" * 30, "tail " + "one  two\tthree\n" * 10 + "one"]
    texts += [" ".join(f"w{k}" for k in repetitive(rng, 300, 4)) for _ in range(20)]
    texts += ["same " * 15, "same " * 15]  # neighbours that would make a run if texts were joined
    rows = [(k if k else None, t, k, "old") for k, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, number int, runs string").repartition(2)
    for r in with_runs(frame).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.number] or "")
        runs = plain_runs(words)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), runs, collapsed(words, runs))
    assert with_runs(frame.limit(0)).count() == 0


def test_run_with_most_periods_is_reported(spark):
    text = " ".join(["a b"] * 12 + ["end"] + ["c"] * 24 + ["stop"] + ["d"] * 24)
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 24, 1, 24000)
    none = run_report(spark.createDataFrame([(2, None)], "doc_id long, text string")).first()
    assert none.n_runs == 0 and none.start is none.length is none.period is none.exponent_milli is None


def test_shorter_runs_are_refused(spark):
    with pytest.raises(ValueError):
        with_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), min_periods=2)
