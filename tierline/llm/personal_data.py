"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words score them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds that are reported whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need a checksum, or words nearby, to be reported.
SCORED_KINDS = ("iban", "local_phone")
KINDS = BASE_KINDS + SCORED_KINDS

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The first digit of a run only: the two characters up to it aren't both digits.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only, so that a number is also found in the reach of an earlier start.
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b)")
LOCAL_PHONE = re.compile(r"(?<![+0-9(.-])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])")

#: Characters of an account number by its country, without spaces.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}

#: Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|\btel|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "local_phone": re.compile(r"phone|call|\btel|mobile|fax", re.I),
}
CONTEXT_CHARS = 40
#: Score without and with such a word nearby.
SCORES = {
    "email": (0.9, 1.0),
    "ip": (0.6, 0.9),
    "card": (0.7, 1.0),
    "phone": (0.7, 1.0),
    "iban": (0.8, 1.0),
    "local_phone": (0.3, 0.7),
}
LEAST_SCORE = 0.5


class Span(NamedTuple):
    """A piece of personal data; offsets are in code points, the end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses: the longest name before an @ that doesn't reach into the previous address."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and EMAIL_NAME.match(text, start - 1):
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            free = host.end()
        else:
            free = at + 1
        at = text.find("@", free)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers with right check digits, without the capitals or digits that follow after a space.

    Codes of no country that gives out such numbers aren't account numbers.
    """
    free = 0
    for m in IBAN.finditer(text):
        ends = [i for i, c in enumerate(m[1], 1) if c != " "]
        length = IBAN_LENGTHS.get(m[1][:2])
        if m.start() < free or not length or len(ends) < length:
            continue
        number, rest = m[1][: ends[length - 1]], m[1][ends[length - 1] :]
        if rest[:1] in ("", " ") and mod97(number.replace(" ", "")):
            free = m.start() + len(number)
            yield m.start(), free


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a pattern and pass its checks, by kind and position."""
    yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() < 38 and 13 <= len(number := digits_of(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in ibans(text))
    for m in LOCAL_PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 13:
            yield "local_phone", *m.span()


def find_spans(text: str) -> list[Span]:
    """All spans of a text, ordered by kind and start."""
    spans = []
    for kind, start, end in candidates(text):
        near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = SCORES[kind][near is not None]
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            spans.append(Span(kind, start, end, score))
    return spans


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def spans_of(texts: pa.Array) -> pa.Array:
    """Spans of each text; null gives an empty list."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    return pa.array(
        [[s._asdict() for s in find_spans(t.as_py())] if t.is_valid else [] for t in texts], pa.list_(kind)
    )


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``pii``, the personal data spans of each whole text.

    Emails, IP addresses, card numbers (Luhn) and international phone numbers
    are always reported; account numbers need their mod-97 check and national
    phone numbers a word like "call" shortly before them.  Only texts with a
    digit or an @ go to Python.  A null or empty text has no spans; an existing
    column ``pii`` is replaced.
    """
    likely = F.when(F.col(text_col).rlike("[0-9@]"), F.col(text_col))
    return docs.withColumn("pii", F.arrow_udf(spans_of, SPANS)(likely))


def written_spans(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    return found.select(
        "doc_id",
        *[F.size(of_kinds(F.col("pii"), kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written_spans(of_kinds(F.col("pii"), *BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        written_spans(F.col("pii")).alias("spans"),
    )
