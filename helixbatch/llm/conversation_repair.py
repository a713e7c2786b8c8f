"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by user and assistant
turns in pairs.  Rows may be kept, given another role, deleted or inserted, each
at a price, and the cheapest way to a sound conversation is searched for.

What an edit costs depends only on a row's role and fault, so a conversation is
a short string of symbols, and most conversations share long parts of it:

1. Re-Pair replaces the most frequent pairs of neighbouring symbols by new ones,
   across all conversations of a few hundred thousand rows, until no pair is
   frequent.  That gives a grammar and one short sequence per conversation.
2. Each symbol has a transfer matrix: from each state of the role pattern to
   each other, the least cost of its rows and the edits that have it, as a rope.
   A rule's matrix is the min-plus product of its two parts, so what many
   conversations share is worked out once, from the bottom up.
3. A conversation's own product gives its cost and its edits.

Texts don't take part in this.  They are read once more in order, one row at a
time, to build the repaired conversation's digest.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from helixbatch.functions.shipping import ship_by_value

#: Prices of the edits; a row cut off in mid-sentence that stays costs one more.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Rows whose sequences share one grammar; a longer conversation is one group.
GROUP_ROWS = 1 << 18
#: A pair of symbols becomes a rule if it occurs at least so often.
MIN_USES = 8
#: Rope leaves hold up to so many edits.
LEAF = 64

SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# States of the role pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STEPS = {SYSTEM: {NOTHING: AFTER_SYSTEM}, USER: {NOTHING: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER}, ASSISTANT: {AFTER_USER: AFTER_ASSISTANT}}
MEASURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
WORD = r"[^\x20\x09-\x0D]"


class Rope(NamedTuple):
    """A long string of edits, made of shared parts; `text` is set in leaves only."""

    text: str | None
    left: Rope | None = None
    right: Rope | None = None
    length: int = 0

    def leaves(self) -> Iterator[str]:
        stack = [self]
        while stack:
            rope = stack.pop()
            if rope.text is None:
                stack += rope.right, rope.left
            else:
                yield rope.text


def leaf(text: str) -> Rope:
    return Rope(text, length=len(text))


def joined(a: Rope, b: Rope) -> Rope:
    if not a.length or not b.length:
        return a if a.length else b
    if a.length + b.length <= LEAF:
        return leaf("".join((*a.leaves(), *b.leaves())))
    return Rope(None, a, b, a.length + b.length)


def before(a: Rope, b: Rope) -> bool:
    """Whether a's edits come before b's in ASCII order."""
    if a is b:
        return False
    x, y, left, right = "", "", a.leaves(), b.leaves()
    while True:
        x, y = x or next(left, ""), y or next(right, "")
        n = min(len(x), len(y))
        if not n or x[:n] != y[:n]:
            return x < y
        x, y = x[n:], y[n:]


Matrix = dict[tuple[int, int], tuple[int, Rope]]


def better(options: Iterable[tuple[tuple[int, int], int, Rope]]) -> Matrix:
    """Per pair of states the least cost, and of its ropes the first in ASCII order.

    Two ropes of one cost and one stretch of rows never begin one with the
    other, as more edits would cost more.  So their order also holds within
    any longer rope, and keeping the first of them loses nothing.
    """
    out: Matrix = {}
    for states, cost, rope in options:
        old = out.get(states)
        if old is None or cost < old[0] or (cost == old[0] and before(rope, old[1])):
            out[states] = (cost, rope)
    return out


UNCHANGED: Matrix = {(s, s): (0, leaf("")) for s in range(4)}


def product(a: Matrix, b: Matrix) -> Matrix:
    return better(((i, j), x + y, joined(r, s)) for (i, m), (x, r) in a.items() for (k, j), (y, s) in b.items() if m == k)


def inserts() -> Matrix:
    """No or some inserted turns: user and assistant turns in their order."""
    found = [((s, s), 0, leaf("")) for s in range(4)]
    for s in range(4):
        state, edits = s, ""
        for _ in range(3):
            state, edits = next(STEPS[role][state] for role in (USER, ASSISTANT) if state in STEPS[role]), edits + "I"
            found.append(((s, state), INSERT * len(edits), leaf(edits)))
    return better(found)


def row_matrix(symbol: int) -> Matrix:
    """One row, with any turns inserted before it."""
    role, fault = divmod(symbol, 4)
    edits = [((s, s), DELETE, leaf("D")) for s in range(4)]
    if fault in (SOUND, TRUNCATED):
        more = CUT_OFF if fault == TRUNCATED else 0
        edits += (((s, t), more, leaf("K")) for s, t in STEPS.get(role, {}).items())
        edits += (((s, t), REROLE + more, leaf("R")) for new in (USER, ASSISTANT) for s, t in STEPS[new].items())
    return product(inserts(), better(edits))


def most_frequent(symbols: np.ndarray, n_symbols: int, min_uses: int) -> list[tuple[int, int]]:
    """The most frequent pairs of neighbours that can be replaced together, as none of them overlaps another."""
    pairs = symbols[:-1] * n_symbols + symbols[1:]
    kinds, counts = np.unique(pairs[(symbols[:-1] >= 0) & (symbols[1:] >= 0)], return_counts=True)
    lefts, rights, out = set(), set(), []
    for k in np.lexsort((kinds, -counts)):
        a, b = divmod(int(kinds[k]), n_symbols)
        if counts[k] < min_uses:
            break
        if a not in rights and b not in lefts and (a != b or (a not in lefts and b not in rights)):
            lefts.add(a)
            rights.add(b)
            out.append((a, b))
    return out


def grammar(symbols: np.ndarray, n_symbols: int, min_uses: int = MIN_USES) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: the shortened symbols (-1 between sequences) and the pairs that the new symbols, from n_symbols on, stand for."""
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1 and (chosen := most_frequent(symbols, total := n_symbols + len(rules), min_uses)):
        codes = np.array(sorted(a * total + b for a, b in chosen))
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * total + symbols[1:], -1)
        rule = np.minimum(np.searchsorted(codes, pairs), len(codes) - 1)
        at = np.flatnonzero(codes[rule] == pairs)
        # in a row of one symbol every second pair is taken, from the left
        fresh = np.append(True, np.diff(at) > 1)
        at = at[(np.arange(len(at)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = total + rule[at]
        symbols = np.delete(symbols, at + 1)
        rules += (divmod(int(c), total) for c in codes)
    return symbols, rules


def cheapest_edits(sequences: np.ndarray) -> list[tuple[int, str]]:
    """Cost and edits of every sequence of row symbols; -1 ends each sequence."""
    shortened, rules = grammar(sequences, 16)
    matrices: list[Matrix | None] = [row_matrix(s) for s in range(16)]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    end, out, whole = inserts(), [], {}
    for part in np.split(shortened, np.flatnonzero(shortened < 0) + 1)[:-1]:
        key = part.tobytes()
        if key not in whole:
            steps = [matrices[s] for s in part[:-1].tolist()]
            while len(steps) > LEAF:  # neighbours first, so that a long conversation's ropes stay shallow
                steps = [product(a, b) for a, b in itertools.zip_longest(steps[::2], steps[1::2], fillvalue=UNCHANGED)]
            state: Matrix = {(NOTHING, NOTHING): (0, leaf(""))}
            for step in steps:
                state = product(state, step)
            final = product(state, end)
            cost, rope = better((((0, 0), *final[NOTHING, s]) for s in (NOTHING, AFTER_ASSISTANT) if (NOTHING, s) in final))[0, 0]
            whole[key] = cost, "".join(rope.leaves())
        out.append(whole[key])
    return out


def conversation_numbers(ids: pa.ChunkedArray) -> np.ndarray:
    """A number for each row's conversation, whatever type its id has."""
    return ids.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)


def row_groups(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Whole conversations, about `rows` rows of them at a time, from rows sorted by conversation."""
    waiting: list[pa.RecordBatch] = []
    limit = rows
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= limit:
            table = pa.Table.from_batches(waiting).combine_chunks()
            conv = conversation_numbers(table["conv_id"])
            cut = int(np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))[-1])
            if cut:
                yield table.slice(0, cut)
            waiting = table.slice(cut).to_batches()
            limit = max(rows, 2 * (table.num_rows - cut))
    if sum(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting).combine_chunks()


def measure_group(table: pa.Table) -> pa.RecordBatch:
    """Counts, cost and edits of each conversation of a group."""
    conv = conversation_numbers(table["conv_id"])
    role, fault, *texts = (table[c].to_numpy() for c in ("role_code", "fault", "text_a", "text_b"))
    new = np.append(True, conv[1:] != conv[:-1])
    starts, owner = np.flatnonzero(new), np.cumsum(new) - 1
    # a row is a duplicate if its role and text were seen earlier in the conversation
    order = np.lexsort((*texts, owner))
    again = np.zeros(len(conv), bool)
    again[order[1:]] = np.logical_and.reduce([k[order[1:]] == k[order[:-1]] for k in (owner, *texts)])
    fault = np.where((fault != BLANK) & again, DUPLICATE, fault).astype(np.int64)
    edits = cheapest_edits(np.insert(4 * role.astype(np.int64) + fault, np.append(starts[1:], len(conv)), -1))
    # turns are in order, nulls first: what is missing between two neighbours adds up to all gaps
    known, turn = table["turn"].is_valid().to_numpy(), table["turn"].fill_null(0).to_numpy()
    gaps = np.zeros(len(conv), np.int64)
    gaps[1:] = np.where(~new[1:] & known[:-1], np.maximum(turn[1:] - turn[:-1] - 1, 0), 0)
    illegal = np.zeros(len(conv), np.int64)
    illegal[1:] = ~new[1:] & ~np.isin(4 * role[:-1] + role[1:], [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
    sums = [pa.array(np.add.reduceat(c.astype(np.int64), starts)) for c in (gaps, fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, illegal)]
    ids = table["conv_id"].combine_chunks().take(pa.array(starts))
    return pa.RecordBatch.from_arrays([ids, *sums, pa.array([c for c, _ in edits], pa.int64()), pa.array([e for _, e in edits], pa.string())], names=["conv_id", *MEASURES, "audit"])


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in row_groups(batches, GROUP_ROWS):
        yield measure_group(table)


def in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Rows of one conversation together, by turn with nulls first; rows of one turn in an order that their texts fix."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "text_a", "text_b")


def plain_rows(conversations: DataFrame) -> DataFrame:
    """The columns needed, nulls in role and text as one space, and two hashes of role and text."""
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    return rows.withColumns({"text_a": F.xxhash64("role", "text"), "text_b": F.xxhash64("text", "role")})


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, and the cheapest edits that give it a sound structure.

    Takes conv_id, turn, role and text; rows are read by turn.  A role counts by
    its first letter (s, u, a).  Columns: gaps (turn numbers missing between the
    first and the last), blank, duplicate and truncated (rows by first fault:
    only white space; role and text seen earlier; no `.`, `!` or `?` at the end),
    illegal (neighbours whose roles may not follow each other), cost, and audit:
    one letter per edit, K keep, R give another role, D delete, I insert an empty
    turn.  Blank and duplicate rows are always deleted.  Of equally cheap edits
    those first in ASCII order are taken.  A null role or text is one space.  An
    empty table gives an empty result; other columns are left out.
    """
    rows = plain_rows(conversations)
    last = F.regexp_extract("text", rf"({WORD})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    facts = in_order(rows.select("conv_id", "turn", role.alias("role_code"), fault.alias("fault"), "text_a", "text_b"))
    shape = conversations.select("conv_id", *(F.lit(0).cast("long").alias(m) for m in MEASURES), F.lit("").alias("audit")).schema
    return facts.mapInArrow(measure, shape)


def edited(audit: str) -> Iterator[tuple[str, str]]:
    """Each edit with the role that its turn has afterwards."""
    at = -((len(audit) - audit.count("D")) % 2)  # an odd number of turns starts with the system's
    for edit in audit:
        yield edit, "system" if at < 0 else ("user", "assistant")[at % 2]
        at += edit != "D"


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str]]:
    """Applies edits to rows that follow their conversation's audit: (the audit's row, "", "") and then (None, role, text) per turn."""
    edits: Iterator[tuple[str, str]] = iter(())
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] == 0:
                yield from ((None, role, "") for _, role in edits)
                edits = edited(row["text"])
                yield row, "", ""
                continue
            for edit, role in edits:
                if edit == "I":
                    yield None, role, ""
                    continue
                if edit != "D":
                    yield None, row["role"] if edit == "K" else role, row["text"]
                break
    yield from ((None, role, "") for _, role in edits)


def with_audits(conversations: DataFrame) -> DataFrame:
    """All rows in order, each conversation's audit before its first row."""
    audits = audit_conversations(conversations).withColumnRenamed("audit", "text").withColumn("part", F.lit(0))
    return in_order(plain_rows(conversations).withColumn("part", F.lit(1)).unionByName(audits, allowMissingColumns=True), "part")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role and text; see `audit_conversations`."""

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        conv, turn = None, 0
        for head, role, text in repaired(batches):
            if head is not None:
                conv, turn = head["conv_id"], 0
                continue
            out.append({"conv_id": conv, "turn": turn, "role": role, "text": text})
            turn += 1
            if len(out) == 4096:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    rows = with_audits(conversations)
    shape = conversations.select("conv_id", F.lit(0).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")).schema
    schema = to_arrow_schema(shape)
    return rows.mapInArrow(turns, shape)


def repair_report(conversations: DataFrame) -> DataFrame:
    """What `audit_conversations` returns, and repaired_sha256 of the repaired turns as `role:text` lines."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        current, digest, between = None, hashlib.sha256(), b""
        for head, role, text in repaired(batches):
            if head is None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
                continue
            if current is not None:
                out.append(current | {"audit": current["text"], "repaired_sha256": digest.hexdigest()})
            current, digest, between = head, hashlib.sha256(), b""
            if len(out) == 4096:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if current is not None:
            out.append(current | {"audit": current["text"], "repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(out, schema)

    rows = with_audits(conversations)
    shape = conversations.select("conv_id", *(F.lit(0).cast("long").alias(m) for m in MEASURES), F.lit("").alias("audit"), F.lit("").alias("repaired_sha256")).schema
    schema = to_arrow_schema(shape)
    return rows.mapInArrow(digests, shape)


ship_by_value(__name__)
