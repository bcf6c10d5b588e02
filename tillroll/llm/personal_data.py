"""Personal data in whole texts, found from anchors.

An Aho-Corasick automaton finds at-signs, plus signs, digits, address schemes and the words that announce an
account in one pass over a text.  At each anchor a small parser finds where the item begins and ends and
checks it, so text without anchors costs no more than that pass.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.common import documents, python_tasks

BASE_KINDS = ("email", "ip", "card", "phone")
# A login is the user part of an address such as ``ftp://name:word@host``; an account is the number or key after its cue.
KINDS = (*BASE_KINDS, "login", "account")
SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"

ACCOUNT_CUES = ("account", "acct", "api_key", "apikey", "compte", "cuenta", "iban", "konto", "password", "secret", "token")

_DIGITS = re.compile(r"[0-9]+")
_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#@:]+(?::[^\s/?#@]*)?)@[A-Za-z0-9]")
_ACCOUNT = re.compile(r"(?: ?(?:no|nr|number)\b\.?|\s{0,3}[:=#]){1,2}\s{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_-]{7,})")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) < 3 or (len(part) == 3 and part <= "255") for part in parts)


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@functools.lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *"0123456789", *ACCOUNT_CUES):
        automaton.add_word(cue, cue)
    automaton.make_automaton()
    return automaton


class _Parsers:
    """Expands anchors, met from left to right, to checked spans.

    Items of one kind never overlap.  One that fails its check still takes its place, so nothing inside it counts.
    """

    def __init__(self, text: str):
        self.text = text
        self.spans: list[Span] = []
        self.after = [0] * len(KINDS)

    def _found(self, kind: int, start: int, end: int, valid: bool) -> None:
        self.after[kind] = end
        if valid:
            self.spans.append((start, kind, end))

    def mail(self, at: int) -> None:
        start = at
        while start > self.after[0] and self.text[start - 1] in _LOCAL_PART:
            start -= 1
        host = _MAIL_HOST.match(self.text, at) if start < at else None
        if host:
            self._found(0, start, host.end(), True)

    def number(self, at: int) -> None:
        if at >= self.after[1]:
            address = _IP.match(self.text, at)
            end = (address or _DIGITS.match(self.text, at)).end()
            self._found(1, at, end, address is not None and _is_ip(address.group()))
        if at >= self.after[2]:
            card = _CARD.match(self.text, at)
            digits = card.group().replace(" ", "").replace("-", "") if card else ""
            self._found(2, at, card.end() if card else at + 1, 14 <= len(digits) <= 19 and passes_luhn(digits))

    def phone(self, at: int) -> None:
        phone = _PHONE.match(self.text, at) if at >= self.after[3] else None
        if phone:
            self._found(3, at, phone.end(), 10 <= sum(c.isdigit() for c in phone.group()) <= 15)

    def login(self, at: int) -> None:
        login = _LOGIN.match(self.text, at)
        if login:
            self._found(4, *login.span(1), True)

    def account(self, at: int, cue: str) -> None:
        end = at + len(cue)
        if end < self.after[5] or self.text[at - 1:at].isalnum():
            return
        iban = _IBAN.match(self.text, end) if cue == "iban" else None
        if iban:
            self._found(5, *iban.span(1), _is_iban(iban.group(1)))
            return
        account = _ACCOUNT.match(self.text, end)
        if account:
            self._found(5, *account.span(1), sum(c.isdigit() for c in account.group(1)) >= 4)


def spans_of(text: str | None) -> list[Span]:
    """``(start, kind, end)`` of each item in code points, the end exclusive; ``kind`` counts through ``KINDS``."""
    if not text:
        return []
    parsers = _Parsers(text)
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only, so places stay
    for last, cue in _anchors().iter(lowered):
        at = last - len(cue) + 1
        if cue == "@":
            parsers.mail(at)
        elif cue == "+":
            parsers.phone(at)
        elif cue == "://":
            parsers.login(at)
        elif cue.isdigit():
            parsers.number(at)
        else:
            parsers.account(at, cue)
    return sorted(parsers.spans)


def with_personal_data(df: DataFrame, keep: list[str], text: str = "text", spans: str = "spans") -> DataFrame:
    """The ``keep`` columns of every row and ``spans``, the personal data of its whole text.

    Spans are ordered by start, then by kind.  A null or empty text has none, and repeated rows are searched
    each.  Other columns of the table, whatever their names, are not read.
    """
    python_tasks(df.sparkSession)
    rows = df.select(*keep, F.col(text).cast("string").alias("_text"))
    schema = StructType(rows.schema.fields[:-1]).add(spans, df.sparkSession.createDataFrame([], f"s {SPAN_TYPE}").schema[0].dataType)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans_of(value.as_py())]
                     for value in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(item))], names=schema.names)

    return rows.mapInArrow(searched, schema)


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many mail addresses, IP addresses, card numbers and phone numbers each document holds, and where all
    personal data lies."""
    found = with_personal_data(documents(spark, base_dir), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(_count_of, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
