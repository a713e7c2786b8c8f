import random

from brute_force import revcomp

from helixbatch.operators.assembly import assemble


def assembled(reads, k):
    """Plain statement: walk from word to word while there is one way on, seen from both sides."""
    spots = {}
    for run, spot, seq in reads:
        for i in range(len(seq) - k + 1):
            word = seq[i : i + k]
            if set(word) <= set("ACGT"):
                spots.setdefault(min(word, revcomp(word)), set()).add((run, spot))
    kept = {w for w, found in spots.items() if len({s for _, s in found}) > 1}
    strands = kept | {revcomp(w) for w in kept}

    def name(word):
        return min(word, revcomp(word))

    def way(word):
        on = [word[1:] + b for b in "ACGT" if word[1:] + b in strands]
        if len(on) == 1 and name(on[0]) != name(word):
            back = [b for b in "ACGT" if revcomp(on[0])[1:] + b in strands]
            if len(back) == 1:
                return on[0]
        return None

    out, left = [], set(kept)
    while left:
        first = min(left)
        path, ring = [first], False
        while (on := way(path[-1])) and not ring:
            ring = on == first
            path += [] if ring else [on]
        if not ring:
            path = [revcomp(w) for w in reversed(path)]
            while on := way(path[-1]):
                path.append(on)
        left -= {name(w) for w in path}
        text = path[0] + "".join(w[-1] for w in path[1:])
        runs = {run for w in path for run, _ in spots[name(w)]}
        out.append((text if ring else min(text, revcomp(text)), len(text), len(runs)))
    return sorted(out)


def spark_rows(spark, reads, k):
    return sorted(map(tuple, assemble(spark.createDataFrame(reads, "run_id string, spot long, seq string"), k).collect()))


def test_sequences_equal_a_plain_walk(spark):
    rng = random.Random(5)
    reads = []
    for copy in range(6):
        text = "".join(rng.choice("ACGT") for _ in range(60))
        ring = "".join(rng.choice("ACGT") for _ in range(9 + copy))
        for source in (text, ring * 4, "A" * 20, text[:25] + revcomp(text[5:30])):
            for _ in range(5):
                at = rng.randrange(max(1, len(source) - 30))
                seq = source[at : at + 30]
                reads.append((f"r{rng.randrange(3)}", len(reads), rng.choice([seq, revcomp(seq), seq[:12] + "N" + seq[13:]])))
    reads += [("r0", 1000, ""), ("r0", 1001, "ACG")]
    for k in (5, 9):
        assert spark_rows(spark, reads, k) == assembled(reads, k)


def test_rings_start_with_their_least_word(spark):
    ring = "AACCTGTCAGGATTCGACTA"
    reads = [("a", 0, ring * 2), ("b", 1, revcomp(ring * 2))]
    rows = spark_rows(spark, reads, 11)
    assert rows == assembled(reads, 11)
    assert [(length, runs) for _, length, runs in rows] == [(len(ring) + 10, 2)]


def test_long_words_and_no_reads(spark):
    text = "".join(random.Random(1).choice("ACGT") for _ in range(300))
    reads = [("a", i, text[i * 20 : i * 20 + 100]) for i in range(11)]
    assert spark_rows(spark, reads, 31) == assembled(reads, 31)
    assert spark_rows(spark, [("a", 0, text)], 31) == []
