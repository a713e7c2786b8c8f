"""Conversation repair against a plain search; the chat turns are made up for the test."""

import random

import numpy as np

from helixbatch.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations, repair_report

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain_edits(rows):
    """Least cost and first edits in ASCII order, by trying every edit of every row."""

    def with_inserts(states):
        out = dict(states)
        for _ in range(3):
            for (state, (cost, edits)), role in [(x, r) for x in list(out.items()) for r in "ua"]:
                if after := NEXT.get((state, role)):
                    out[after] = min(out.get(after, (10**9, "")), (cost + 2, edits + "I"))
        return out

    states = {"": (0, "")}
    for role, fault in rows:
        options = []
        for state, (cost, edits) in with_inserts(states).items():
            options.append((state, (cost + 3, edits + "D")))
            if fault in (0, 3):
                for new, letter, price in [("sua?"[role], "K", 0), ("u", "R", 2), ("a", "R", 2)]:
                    if after := NEXT.get((state, new)):
                        options.append((after, (cost + price + (fault == 3), edits + letter)))
        states = {s: min(v for t, v in options if t == s) for s, _ in options}
    states = with_inserts(states)
    return min(states[s] for s in ("", "a") if s in states)


def test_edits_match_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        sequences = []
        for n in rng.choices([1, 2, 3, 5, 8, 8, 20, 60, 200], k=rng.randrange(1, 40)):
            sequences.append([(rng.randrange(4), rng.choice([0, 0, 1, 2, 3])) if rng.random() < 0.3 else (1 + k % 2, 0) for k in range(n)])
        symbols = [x for s in sequences for x in [*(4 * role + fault for role, fault in s), -1]]
        assert cheapest_edits(np.array(symbols, np.int64)) == [plain_edits(s) for s in sequences]


def test_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "Still there"), (2, 4, "assistant", " \n"),
        (3, None, None, None), (3, None, "tool", "42."), (3, 7, "user", "Why?"),
        (4, 5, "assistant", "Yes."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(frame).collect()}
    assert found.pop(3) in [(0, 1, 0, 0, 2, 7, "DRR"), (0, 1, 0, 0, 2, 7, "RDR")]  # its first two rows have no order
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 9, "KDRD"), 4: (0, 0, 0, 0, 0, 2, "IK")}
    turns = sorted((r.conv_id, r.turn, r.role, r.text) for r in repair_conversations(frame).collect())
    assert [t for t in turns if t[0] == 1] == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]
    assert [t for t in turns if t[0] == 4] == [(4, 0, "user", ""), (4, 1, "assistant", "Yes.")]
    assert repair_report(frame.limit(0)).count() == 0
