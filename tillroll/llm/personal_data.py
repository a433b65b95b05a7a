"""Finding personal data in documents.

Regular expressions propose spans, checksum and range checks confirm them, and
words shortly before a span adjust its score. Every pattern is applied so that
a text is read in linear time, however long its runs of letters or digits are.

Edge cases: a null or empty text has no spans; repeated rows are searched one
by one; other input columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_parquet_table

# Kinds whose format and check alone decide; they come first, in this order.
FORMAT_KINDS = ("email", "ip", "card", "phone")
# Kinds that need a checksum or a context word as well.
EXTRA_KINDS = ("iban", "ssn")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank"),
    "ssn": ("ssn", "social security", "insurance"),
}
CONTEXT_CHARS = 40
FORMAT_SCORE = {"email": 0.6, "ip": 0.5, "card": 0.5, "phone": 0.5, "iban": 0.3, "ssn": 0.3}
CHECKSUM_BONUS = 0.3
CONTEXT_BONUS = 0.2

SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("score", pa.float64()), ("value", pa.string())]))


def luhn_valid(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def mod97_valid(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0  # end of the last match, or the place after the last '@' tried
    at = text.find("@")
    while at >= 0:
        left = text[done:at]
        start = done + len(left.rstrip(LOCAL_PART))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in IP.finditer(text):
        if all(len(part) <= 3 or not part[:-3].strip("0") for part in m[0].split(".")) and \
                all(int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield m.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn_valid(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in IBAN.finditer(text):
        # A following group of capitals may have been taken along: try each group end, longest first.
        ends = [i for i in range(len(m[0]), 14, -1) if i == len(m[0]) or m[0][i] == " "]
        for end in ends:
            if mod97_valid(m[0][:end].replace(" ", "")):
                yield m.start(), m.start() + end
                break


FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans,
           "ssn": lambda text: (m.span() for m in SSN.finditer(text))}
CHECKSUMMED = ("card", "iban")


def find_spans(text: str | None, threshold: float = 0.5) -> list[dict]:
    """Spans of personal data in ``text``, by kind and then start.

    Offsets count code points; the end is exclusive.
    """
    found = []
    for kind, finder in FINDERS.items():
        for start, end in finder(text or ""):
            before = text[max(0, start - CONTEXT_CHARS):start].lower()
            score = (FORMAT_SCORE[kind] + CHECKSUM_BONUS * (kind in CHECKSUMMED)
                     + CONTEXT_BONUS * any(w in before for w in CONTEXT[kind]))
            if score >= threshold:
                found.append({"kind": kind, "start": start, "end": end, "score": round(score, 2),
                              "value": text[start:end]})
    return found


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans``: every span of personal data in each whole text.

    ``threshold`` is the lowest score kept. Up to 0.5 it keeps every span of
    FORMAT_KINDS; bank accounts need their checksum and social security
    numbers a context word.
    """
    def search(batches):
        for batch in batches:
            spans = [find_spans(t, threshold) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS_TYPE)],
                                             names=["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind:string,start:int,end:int,score:double,value:string>>"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(search, schema)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data per document: counts by kind, all spans as text, and a digest.

    ``base_sha256`` covers the spans whose format alone decides, so that two
    runs can be compared without storing the data itself.
    """
    found = find_personal_data(read_parquet_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in FORMAT_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*FORMAT_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
