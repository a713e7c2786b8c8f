"""Places by which reads and genome find each other."""

import random

import numpy as np

from brute_force import revcomp
from helixbatch.operators import seeds


def _places(text):
    codes = seeds.CODES[np.frombuffer(("N" * seeds.MARGIN + text + "N" * seeds.MARGIN).encode(), np.uint8)]
    bases, _, known, hashes = seeds.places(codes)
    return bases, known, seeds.stretch_of(hashes)


def test_long_stretches_need_few_places_and_both_strands_choose_the_same():
    rng = random.Random(3)
    text = "".join(rng.choice("ACGT") for _ in range(20_000))  # a made-up genome
    bases, known, stretch = _places(text)
    other, _, other_stretch = _places(revcomp(text))
    chosen = np.flatnonzero((stretch == 32) & (known == 15))
    assert len(chosen) < 0.15 * len(text)
    assert np.diff(chosen).max() <= 18  # every 32 bases hold the middle 15 of one
    inner = slice(2 * seeds.MARGIN, -2 * seeds.MARGIN)
    assert (bases[inner] == other[::-1][inner]).all()
    assert (stretch[inner] == other_stretch[::-1][inner]).all()


def test_a_read_sends_one_place_per_segment(spark):
    rng = random.Random(4)
    seq = "".join(rng.choice("ACGT") for _ in range(150))
    reads = spark.createDataFrame([("a", seq, 32), ("b", revcomp(seq), 32), ("c", "N" * 150, 32)], "read_id string, seq string, k int")
    rows = seeds.read_places(reads, 3).collect()
    assert sorted((r.read_id, r.seg) for r in rows) == [(x, i) for x in "ab" for i in range(3)]
