"""Finds personal data in text: proposed by patterns, confirmed by checksums, weighed by context.

A regular expression proposes each span with a first score.  A validator then
confirms it or drops it: Luhn for payment cards, mod-97 for bank accounts,
number ranges for addresses.  Words close by raise the score ("phone") or lower
it ("invoice"), and spans that reach the threshold are reported.

Common forms of an email address, IP address, card or phone number are always
reported once their validator accepts them; context only changes their score.
When such a form fails because other digits follow it, as in a phone number
with an address behind it, its parts are looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixbatch.functions.shipping import ship_by_value

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
THRESHOLD = 0.5
#: What a word close by adds to the score or takes from it.
CONTEXT_WEIGHT = 0.3
#: Characters before and after a span in which context words count.
BEFORE, AFTER = 60, 30
#: Words that speak for a kind, in English, German, French and Spanish.
SUPPORT = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "address", "host", "server", "adresse", "dirección"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "kreditkarte", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "call", "mobile", "cell", "fax", "whatsapp", "telefon", "handy", "anruf", "téléphone", "portable", "teléfono", "móvil", "llame"},
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
}
#: Words that speak against any kind: such numbers only look personal.
AGAINST = {"isbn", "issn", "invoice", "order", "version", "part", "serial", "model", "ticket", "rechnung", "bestellnummer", "artikelnummer", "facture", "commande", "factura", "pedido"}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HIDDEN_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[({] ?(?:at|AT|@) ?[\])}] ?[A-Za-z0-9-]++(?: ?(?:[\[({] ?(?:dot|DOT|\.) ?[\])}] ?|\.)[A-Za-z0-9-]++)+")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SOCIAL_SECURITY = re.compile(r"(?<![0-9.-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
NORTH_AMERICAN = re.compile(r"(?<![0-9A-Za-z.+-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![0-9A-Za-z-])")
LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z.+-])(?:\(0[0-9]{1,5}\)|0[0-9]{1,5})(?:[ ./-]{1,3}[0-9]{2,8}){1,5}(?![0-9A-Za-z-])")
NUMBER = re.compile(r"[0-9]+")
WORD = re.compile(r"[^\W\d_]+")
SPAN = "array<struct<kind:string,start:long,end:long,score:double,standard:boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    standard: bool


def digits(text: str) -> str:
    return "".join(NUMBER.findall(text))


def luhn(number: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """The checksum of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def is_card(text: str) -> bool:
    number = digits(text)
    return 13 <= len(number) <= 19 and luhn(number)


def is_address(text: str) -> bool:
    return all(len(part := n.lstrip("0")) < 4 and int(part or 0) <= 255 for n in text.split("."))


def is_phone(text: str) -> bool:
    return 9 <= len(digits(text)) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; the part before the '@' is found backwards from there, which takes linear time."""
    free = 0
    for m in DOMAIN.finditer(text):
        head = text[free : m.start()]
        start = free + len(head.rstrip(LOCAL_PART))
        if start < m.start():
            yield start, m.end()
        free = m.end() if start < m.start() else m.start() + 1


def card_within(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Card numbers inside a longer chain of digits: up to five of its groups, written as cards are."""
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return  # digits of a key or another code
    groups = [m.span() for m in NUMBER.finditer(text, start, end)]
    at = 0
    while at < len(groups):
        for size in (1, 3, 4, 5):
            part = groups[at : at + size]
            lengths = [b - a for a, b in part]
            shaped = size == 1 or lengths == [4, 6, 5] or (lengths[:3] == [4, 4, 4] and lengths[-1] <= 4)
            if len(part) == size and shaped and text[part[0][0]] in "23456" and 13 <= sum(lengths) <= 19 and luhn(digits(text[part[0][0] : part[-1][1]])):
                yield part[0][0], part[-1][1]
                at += size - 1
                break
        at += 1


def phone_within(text: str, start: int, end: int, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """The phone number at the start of a longer chain: up to the next span found, or as long as its country's numbers are."""
    stop = min((s.start for s in taken if start < s.start < end), default=end)
    ends, count = [], 0
    for m in NUMBER.finditer(text, start, stop):
        count += m.end() - m.start()
        if count > 15:
            break
        if count >= 9 and (text[start + 1] != "1" or count == 11):
            ends.append(m.end())
    if ends:
        yield start, ends[-1]


def account_within(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The longest start of the match that ends with a group and has the right checksum."""
    for stop in [end, *(k for k in range(end - 1, start + 14, -1) if text[k] in " -")]:
        if mod_97(text[start:stop].replace(" ", "").replace("-", "")):
            yield start, stop
            return


def weigh(text: str, kind: str, start: int, end: int, score: float) -> float:
    words = {w.lower() for w in WORD.findall(text[max(0, start - BEFORE) : start] + " " + text[end : end + AFTER])}
    score += CONTEXT_WEIGHT * (bool(words & SUPPORT[kind]) - bool(words & AGAINST))
    return round(min(max(score, 0.0), 1.0), 2)


def personal_data(text: str) -> list[Span]:
    """All spans of one text, by kind as in KINDS and then by start."""
    found: list[Span] = []
    broken: list[tuple[str, int, int]] = []
    has_digit = NUMBER.search(text) is not None
    for start, end in emails(text) if "@" in text else ():
        found.append(Span("email", start, end, max(THRESHOLD, weigh(text, "email", start, end, 0.9)), True))
    for kind, pattern, valid, score in (("ip", ADDRESS, is_address, 0.6), ("card", DIGIT_CHAIN, is_card, 0.7), ("phone", INTERNATIONAL, is_phone, 0.7)):
        for m in pattern.finditer(text) if has_digit else ():
            if valid(m[0]):
                found.append(Span(kind, *m.span(), max(THRESHOLD, weigh(text, kind, *m.span(), score)), True))
            elif kind != "ip" and m.end() - m.start() > 12:
                broken.append((kind, *m.span()))
    more: list[tuple[str, int, int, float]] = []
    if "[" in text or "(" in text or "{" in text:
        more += (("email", *m.span(), 0.7) for m in HIDDEN_EMAIL.finditer(text))
    if has_digit:
        more += (("card", a, b, 0.6) for kind, start, end in broken if kind == "card" for a, b in card_within(text, start, end))
        more += (("phone", a, b, 0.6) for kind, start, end in broken if kind == "phone" for a, b in phone_within(text, start, end, found))
        more += (("iban", a, b, 0.8) for m in ACCOUNT.finditer(text) for a, b in account_within(text, *m.span()))
        more += (("ssn", *m.span(), 0.5) for m in SOCIAL_SECURITY.finditer(text))
        more += (("phone", *m.span(), 0.5) for m in NORTH_AMERICAN.finditer(text))
        more += (("phone", *m.span(), 0.3) for m in LOCAL_PHONE.finditer(text) if 7 <= len(digits(m[0])) <= 13)
    return sorted(found + further(text, found, more), key=lambda s: (KINDS.index(s.kind), s.start))


def further(text: str, found: list[Span], more: list[tuple[str, int, int, float]]) -> list[Span]:
    """Those other proposals that reach the threshold, best first; each must begin and end outside the spans already taken."""
    scored = [Span(kind, start, end, weigh(text, kind, start, end, score), False) for kind, start, end, score in more]
    out: list[Span] = []
    taken = bytearray(len(text)) if scored else bytearray()
    for s in found if scored else ():
        taken[s.start : s.end] = b"\1" * (s.end - s.start)
    for s in sorted(scored, key=lambda s: (-s.score, s.start, -s.end)):
        if s.score >= THRESHOLD and not taken[s.start] and not taken[s.end - 1] and 2 not in taken[s.start : s.end]:
            taken[s.start : s.end] = b"\2" * (s.end - s.start)
            out.append(s)
    return out


def find_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[s._asdict() for s in personal_data(t)] if t else [] for t in texts], dtype=object)


def with_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with `personal_data`: kind, start, end, score and `standard` of every span in the text.

    Places count code points, the end exclusive; `standard` marks the common
    forms.  Spans are ordered by kind as in KINDS, then by start.  A null or
    empty text has none.  A column of that name is replaced, others are kept.
    """
    return documents.drop("personal_data").withColumn("personal_data", F.pandas_udf(find_spans, SPAN).asNondeterministic()("text"))


def replace_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        parts, at = [], 0
        for s in sorted(found if found is not None else (), key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                parts += text[at : s["start"]], f"[{s['kind']}]"
            at = max(at, s["end"])
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pd.Series(out, dtype=object)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` with every span in the text replaced by its kind in square brackets, overlapping ones by the first's."""
    found = with_personal_data(documents)
    return found.withColumn("text", F.pandas_udf(replace_spans, "string")("text", "personal_data"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's count of common forms by kind, their digest, and all spans found."""
    found = with_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    common = F.filter("personal_data", lambda s: s["standard"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(common, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind in KINDS[:4]), F.sha2(listed(common), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


ship_by_value(__name__)
