"""Plain-Python statements of what the Spark jobs compute, for small inputs.

These read the same raw lines as the jobs, with no Spark, and are used only
to check the jobs on small tables.
"""

from __future__ import annotations

import numpy as np

# The Unicode White_Space characters.
WHITE = "".join(
    chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def parse_genome(lines: list[tuple[int, str]]) -> list[tuple[str, str]]:
    """[(contig, sequence)] in header order."""
    out: list[list] = []
    for _, line in sorted(lines):
        text = line.strip(WHITE)
        if text.startswith(">"):
            name = text[1:]
            for i, ch in enumerate(name):
                if ch in WHITE:
                    name = name[:i]
                    break
            out.append([name, []])
        elif text and out:
            out[-1][1].append(text.upper())
    return [(name, "".join(parts)) for name, parts in out]


def parse_fastq(lines: list[tuple[str, int, str]]) -> list[dict]:
    """Well-formed records of '<run>_<mate>.fastq' files."""
    files: dict[str, list[tuple[int, str]]] = {}
    for name, no, line in lines:
        files.setdefault(name, []).append((no, line))
    out = []
    for name, rows in files.items():
        stem = name[: -len(".fastq")] if name.endswith(".fastq") else None
        if stem is None or "_" not in stem:
            continue
        run, mate = stem.rsplit("_", 1)
        if mate not in ("1", "2"):
            continue
        text = [line[:-1] if line.endswith("\r") else line for _, line in sorted(rows)]
        for r in range(0, len(text), 4):
            g = text[r : r + 4]
            if len(g) < 4 or not g[0].startswith("@") or not g[2].startswith("+") or len(g[1]) != len(g[3]):
                continue
            rid = g[0][1:]
            for i, ch in enumerate(rid):
                if ch in WHITE:
                    rid = rid[:i]
                    break
            out.append({"run_id": run, "read_id": rid, "mate": int(mate), "seq": g[1].upper(), "qual": g[3]})
    return out


def revcomp(s: str) -> str:
    return s.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def best_placement(seq: str, genome: list[tuple[str, str]], max_mismatch: int = 2, min_len: int = 20):
    """(contig, pos, strand, nm, mapq) of the best placement, or None; every position is tried."""
    L = len(seq)
    if L < min_len:
        return None
    found = []
    for ordinal, (contig, g) in enumerate(genome):
        if len(g) < L:
            continue
        ga = np.frombuffer(g.encode("utf-32-le"), dtype=np.uint32)
        windows = np.lib.stride_tricks.sliding_window_view(ga, L)
        for strand, q in (("+", seq), ("-", revcomp(seq))):
            qa = np.frombuffer(q.encode("utf-32-le"), dtype=np.uint32)
            bad = (windows != qa) | (windows == ord("N")) | (qa == ord("N"))
            nm = bad.sum(axis=1)
            for p in np.nonzero(nm <= max_mismatch)[0]:
                found.append((int(nm[p]), ordinal, int(p) + 1, 0 if strand == "+" else 1, contig, strand))
    if not found:
        return None
    found.sort()
    best = found[0]
    ties = sum(1 for f in found if f[0] == best[0])
    return best[4], best[2], best[5], best[0], 60 if ties == 1 else 0
