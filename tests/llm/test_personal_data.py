"""Personal data found in texts; all names, numbers and addresses are made up for the test or are published examples."""

import random
import re

import pytest

from helixbatch.llm.personal_data import personal_data, personal_data_report, with_personal_data, without_personal_data

COMMON = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        total = sum(int(c) if k % 2 == 0 else (2 * int(c) - 9 if int(c) > 4 else 2 * int(c)) for k, c in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "phone": 9 <= len(digits) <= 15}.get(kind, kind == "ip" and all(int(p) <= 255 for p in text.split(".")))


def common_forms(text):
    return [(k, m.start(), m.end()) for k, p in COMMON.items() for m in re.finditer(p, text) if accepted(k, m[0])]


def test_common_forms_match_plain_patterns():
    rng = random.Random(4)
    parts = ["@", ".", "..", "+", "-", " ", "(", ")", "a", "b.c", "1", "23", "456", "0000", "4111 1111 1111 1111", "x@y.z", "+1 (603) 555-8791", "84.26.86.227", "ü", "_", "%", "[at]", " phone "]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert [(s.kind, s.start, s.end) for s in personal_data(text) if s.standard] == common_forms(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("call +1 (843) 555-7672 170.106.47.218 now", ["ip 170.106.47.218", "phone +1 (843) 555-7672"]),
        ("card 4111111111111111 84.26.86.227", ["ip 84.26.86.227", "card 4111111111111111"]),
        ("pay to DE89 3704 0044 0532 0130 00 today", ["iban DE89 3704 0044 0532 0130 00"]),
        ("GB82 WEST 1234 5698 7654 32 PLEASE PAY NOW", ["iban GB82 WEST 1234 5698 7654 32"]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("SSN 078-05-1120", ["ssn 078-05-1120"]),
        ("part number 078-05-1120", []),
        ("Telefon 030 1234567", ["phone 030 1234567"]),
        ("invoice 030 1234567", []),
        ("write to jo.doe [at] example.com", ["email jo.doe [at] example.com"]),
        ("token = 0b96a4111111111111111 12345c", []),
        ("released 2024-05-17, version 1.2.3, page 100", []),
    ],
)
def test_checksums_and_context(text, expected):
    assert [f"{s.kind} {text[s.start : s.end]}" for s in personal_data(text)] == expected


def test_long_odd_texts_take_linear_time():
    for text in ["a@" * 300000, "1" * 500000, "+1" + " " * 500000, "1 " * 100000, "A" * 500000, "a.b-" * 100000]:
        assert personal_data(text) == []


def test_documents(spark):
    rows = [(1, None, "x"), (2, "", None), (None, "é a@b.de ü", "y"), (4, "+49 30 1234567, a@b.de", "z"), (4, "+49 30 1234567, a@b.de", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, personal_data string")
    found = {r.doc_id: r for r in with_personal_data(frame).collect()}
    assert found[1].personal_data == [] and found[2].personal_data == []
    assert [(s.kind, s.start, s.end) for s in found[None].personal_data] == [("email", 2, 8)]
    cleaned = {r.doc_id: r.text for r in without_personal_data(frame).collect()}
    assert cleaned == {1: None, 2: "", None: "é [email] ü", 4: "[phone], [email]"}
    assert with_personal_data(frame.limit(0)).count() == 0


def test_report_matches_plain_patterns(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in personal_data_report(spark, sf0001).collect():
        common = common_forms(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in common) for kind in COMMON]
        assert {f"{k}:{a}:{b}" for k, a, b in common} <= set(r.spans.split(",")) | {""}
