"""Personal data in texts: addresses, numbers and accounts, each with its place and a score.

A pattern proposes spans, a check of its digits (Luhn for cards, remainder 97 for bank
accounts, value ranges) confirms them, and words nearby raise or lower the score. E-mail
addresses, IP addresses, long card numbers and international phone numbers count wherever pattern and
check agree. The weaker kinds after them need a score of ``least``, which for
most takes a word such as "phone" close by, and never overlap a span found before.

The patterns take runs of characters whole and never go back, so the time grows with the
length of a text and not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.tables import slices

SPANS = "array<struct<kind string, start int, end int, score double>>"
NEAR = 40  # characters before and after a span whose words count
LIFT = 0.3
# Words that make a number less likely to be personal, whatever its kind.
AGAINST = {"version", "isbn", "issn", "serial", "invoice", "order", "tracking", "model", "build", "sku"}


def _digits(found: str) -> str:
    return "".join(c for c in found if c.isdigit())


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as in card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international bank account number fit."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _address_parts(found: str) -> int:
    parts = (p.lstrip("0") for p in found.split("."))
    return len(found) * all(len(p) < 4 and int(p or 0) <= 255 for p in parts)


def _card(shortest: int, longest: int) -> Callable[[str], int]:
    def length(found: str) -> int:
        digits = _digits(found)
        return len(found) * (shortest <= len(digits) <= longest and luhn(digits))

    return length


def _account(found: str) -> int:
    """Length of the longest part, ending between groups, whose check digits fit."""
    for end in [len(found)] + [m.start() for m in re.finditer(" ", found)][::-1]:
        plain = found[:end].replace(" ", "")
        if 15 <= len(plain) <= 34 and mod97(plain):
            return end
    return 0


@dataclass(frozen=True)
class Kind:
    """How one kind is found. A proposed span has group ``hit``; ``length`` tells how much of it is
    confirmed, 0 for nothing. ``hint`` is a character without which a text cannot hold the kind."""

    name: str
    pattern: re.Pattern
    length: Callable[[str], int]
    score: float
    words: frozenset[str]
    hint: str = ""
    certain: bool = False


KINDS = (
    Kind("email", re.compile(r"(?P<hit>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"), len, 0.9,
         frozenset({"mail", "email", "e-mail", "contact", "write"}), "@", True),
    Kind("ip", re.compile(r"(?P<hit>[0-9]++(?:\.[0-9]++){3})|[0-9]++"), _address_parts, 0.6,
         frozenset({"ip", "host", "address", "server", "client", "login"}), ".", True),
    Kind("card", re.compile(r"(?P<hit>[0-9](?:[ -]?[0-9])++)"), _card(16, 19), 0.8,
         frozenset({"card", "credit", "debit", "visa", "mastercard", "payment", "carte", "karte", "tarjeta"}), "", True),
    Kind("phone", re.compile(r"(?P<hit>\+[0-9][ ().0-9-]+[0-9])"), lambda s: len(s) * (8 <= len(_digits(s)) <= 15), 0.7,
         frozenset({"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"}), "+", True),
    Kind("iban", re.compile(r"(?<![A-Za-z0-9])(?P<hit>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{1,4}){3,8}+)(?![A-Za-z0-9])"), _account, 0.9,
         frozenset({"iban", "account", "bank", "konto", "compte", "cuenta"})),
    Kind("short_card", re.compile(r"(?<![0-9])(?P<hit>3(?:[ -]?[0-9]){13,14}+)(?![ -]?[0-9])"), _card(14, 15), 0.3,
         frozenset({"card", "credit", "amex", "diners", "payment", "carte", "karte", "tarjeta"})),
    Kind("national_phone", re.compile(r"(?<![0-9+])(?P<hit>[(]?[0-9]{2,5}[)]?(?:[ /.-]{1,2}[0-9]{2,8}){1,4}+)(?![0-9])"), lambda s: len(s) * (7 <= len(_digits(s)) <= 12), 0.2,
         frozenset({"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"})),
    Kind("social_security", re.compile(r"(?<![0-9-])(?P<hit>(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])"), len, 0.3,
         frozenset({"ssn", "social", "security"}), "-"),
)
CERTAIN = tuple(kind.name for kind in KINDS if kind.certain)


def find(text: str, least: float = 0.5) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in ``text``, by kind as listed in ``KINDS``, then by start."""
    found: list[tuple[str, int, int, float]] = []
    for kind in KINDS:
        if kind.hint not in text:
            continue
        taken = [] if kind.certain else sorted((start, end) for _, start, end, _ in found)
        at = 0
        for match in kind.pattern.finditer(text):
            size = kind.length(match["hit"]) if match["hit"] else 0
            if not size:
                continue
            start, end = match.start("hit"), match.start("hit") + size
            around = text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]
            words = {word.strip(".,;:!?()\"'#=") for word in around.lower().split()}
            score = kind.score + LIFT * (not words.isdisjoint(kind.words)) - LIFT * (not words.isdisjoint(AGAINST))
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if kind.certain or (score >= least and not (at < len(taken) and taken[at][0] < end)):
                found.append((kind.name, start, end, round(min(max(score, 0.0), 1.0), 2)))
    return found


def with_personal_data(df: DataFrame, text: str = "text", name: str = "personal_data", least: float = 0.5) -> DataFrame:
    """``df`` with ``name``: kind, place (in code points, end exclusive) and score of all personal data.

    A null or empty text has none. Rows are judged one by one, so repeated rows get equal results;
    an existing column ``name`` is replaced and all others stay.
    """

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fields = ("kind", "start", "end", "score")
        for batch in slices(batches):
            yield pd.Series([[dict(zip(fields, span)) for span in find(t, least)] if t else [] for t in batch], dtype=object)

    return df.withColumn(name, spans(F.col(f"`{text}`")))


def redacted(df: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """``df`` with all personal data in ``text`` replaced by its kind, as in ``<email>``. Of spans that
    overlap, the first names the replacement for all. A null text stays null."""

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        out, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e, _ in find(value, least)):
            if start >= done:
                out += [value[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join(out) + value[done:]

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in slices(batches):
            yield pd.Series([clean(t) for t in batch], dtype=object)

    return df.withColumn(text, cleaned(F.col(f"`{text}`")))
