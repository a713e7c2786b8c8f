"""Read-QC statistics against plain pandas over the whole sf0.01 read table."""

import os

import numpy as np
import pandas as pd
import pytest

from brute_force import parse_fastq
from helixbatch.operators import read_qc
from helixbatch.sources import fastq


@pytest.fixture(scope="module")
def reads(spark, sf001):
    return fastq.fastq_reads(spark.read.parquet(os.path.join(sf001, "fastq_lines.parquet"))).cache()


@pytest.fixture(scope="module")
def plain(sf001):
    raw = pd.read_parquet(os.path.join(sf001, "fastq_lines.parquet"))
    return pd.DataFrame(parse_fastq(list(raw[["file_name", "line_no", "line"]].itertuples(index=False, name=None))))


def _per_position(plain):
    rows = []
    for r in plain.itertuples():
        for i, (b, q) in enumerate(zip(r.seq, r.qual)):
            rows.append((r.run_id, r.mate, i + 1, b, ord(q) - 33))
    return pd.DataFrame(rows, columns=["run_id", "mate", "position", "base", "q"])


def test_position_profile(reads, plain):
    got = read_qc.position_profile(reads).toPandas().set_index(["run_id", "mate", "position"]).sort_index()
    pp = _per_position(plain)
    g = pp.groupby(["run_id", "mate", "position"])
    want = pd.DataFrame({"bases": g.size(), "mean_quality": g.q.mean()})
    for letter in "ACGTN":
        want[f"{letter.lower()}_share"] = g.base.apply(lambda s, letter=letter: (s == letter).mean())
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    for c in want.columns:
        assert np.allclose(got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float)), c


def test_read_mean_quality_and_lengths(reads, plain):
    got = read_qc.read_mean_quality(reads).toPandas().set_index(["run_id", "mate"]).sort_index()
    p = plain[plain.seq.str.len() > 0].copy()
    p["mq"] = [np.mean([ord(c) - 33 for c in q]) for q in p.qual]
    g = p.groupby(["run_id", "mate"])
    assert np.allclose(got.mean_read_quality, g.mq.mean().sort_index())
    assert (got.low_quality_reads.to_numpy() == g.mq.apply(lambda s: (s < 20).sum()).sort_index().to_numpy()).all()
    lengths = read_qc.read_length_range(reads).toPandas().set_index(["run_id", "mate"]).sort_index()
    pl = plain.assign(n=plain.seq.str.len()).groupby(["run_id", "mate"]).n
    assert (lengths.shortest.to_numpy() == pl.min().sort_index().to_numpy()).all()
    assert (lengths.bases.to_numpy() == pl.sum().sort_index().to_numpy()).all()


def test_duplication_exact_and_sketched(reads, plain):
    exact = read_qc.sequence_duplication_level(reads).toPandas().set_index(["run_id", "mate"]).sort_index()
    want = plain.groupby(["run_id", "mate"]).seq.nunique().sort_index()
    assert (exact.distinct_sequences.to_numpy() == want.to_numpy()).all()
    approx = read_qc.approx_duplication_level(reads).toPandas().set_index(["run_id", "mate"]).sort_index()
    rel = (approx.distinct_estimate - exact.distinct_sequences).abs() / exact.distinct_sequences
    assert (rel <= 0.02).all()
    assert ((approx.duplication >= 0) & (approx.duplication <= 1)).all()


def test_modules_cover_every_run_and_mate(reads):
    mods = read_qc.read_qc_modules(reads).toPandas()
    per = mods.groupby(["run_id", "mate"]).module.apply(sorted)
    assert all(m == sorted(["base_quality", "read_quality", "n_content", "base_balance", "duplication", "read_length"]) for m in per)
    assert set(mods.status) <= {"PASS", "WARN", "FAIL"}
    tally = read_qc.qc_tally_from_modules(read_qc.read_qc_modules(reads)).toPandas()
    assert ((tally["pass"] + tally.warn + tally.fail) == 6).all()


def test_module_limits(spark):
    rows = [
        ("R", "a", 1, "ACGT", "5555"),  # made-up reads: quality 20 everywhere
        ("R", "b", 1, "ACGT", "5555"),
        ("R", "c", 1, "", ""),
    ]
    df = spark.createDataFrame(rows, "run_id string, read_id string, mate int, seq string, qual string")
    got = {r.module: (r.statistic, r.status) for r in read_qc.read_qc_modules(df).collect()}
    assert got["base_quality"] == (20.0, "WARN")
    assert got["read_quality"] == (20.0, "WARN")
    assert got["read_length"] == (0.0, "FAIL")
    assert got["duplication"][1] == "WARN" and abs(got["duplication"][0] - 1 / 3) < 1e-9
    assert got["n_content"] == (0.0, "PASS")
