"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerflow.llm.rows import per_text


class Span(NamedTuple):
    """A find between two code point offsets, the end exclusive, with a score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


#: Kinds that a pattern and a check settle, in report order; then kinds that need their context.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "national_id")

#: Characters on either side of a span in which words count for or against it.
CONTEXT = 50
#: Spans of the further kinds are kept from this score on.
THRESHOLD = 0.5

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Pattern, score without context, words that speak for it, by kind.
_WEAK = {
    "local_phone": (
        re.compile(r"(?<![+0-9.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9-])"),
        0.3,
        re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|telefon|teléfono|téléphone)\b", re.IGNORECASE),
    ),
    "national_id": (
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        0.4,
        re.compile(r"\b(?:ssn|social security|tax id|taxpayer)\b", re.IGNORECASE),
    ),
}
_AGAINST = re.compile(r"\b(?:order|invoice|isbn|version|part|serial)\b", re.IGNORECASE)


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn formula."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an account number without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so that a long text without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at - _LOCAL_PART.match(text[free:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield m.span()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        found = m[0]  # words in capitals may follow the number
        while found:
            if len(compact := found.replace(" ", "")) >= 15 and mod_97(compact):
                yield m.start(), m.start() + len(found)
                break
            found = found.rpartition(" ")[0]


def _covered(spans: list[Span]) -> tuple[list[int], list[int]]:
    """The starts and ends of what the spans cover together, in order."""
    starts, ends = [], []
    for start, end in sorted((span.start, span.end) for span in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _overlaps(taken: tuple[list[int], list[int]], start: int, end: int) -> bool:
    starts, ends = taken
    before = bisect_left(starts, end)
    return before > 0 and ends[before - 1] > start


def find(text: str) -> list[Span]:
    """All spans, by kind in the order of ``KINDS``, then by start.

    Spans of one kind do not overlap.  A span of a further kind that overlaps one found before
    it is left out.
    """
    spans = [Span("email", *at, 1.0) for at in _emails(text)]
    if any(map(text.__contains__, "0123456789")):
        for kind, spots in (("ip", _ips), ("card", _cards), ("phone", _phones), ("iban", _ibans)):
            spans += (Span(kind, *at, 1.0) for at in spots(text))
        for kind, (pattern, score, words) in _WEAK.items():
            taken = _covered(spans)
            for m in pattern.finditer(text):
                start, end = m.span()
                around = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
                total = score + 0.4 * bool(words.search(around)) - 0.3 * bool(_AGAINST.search(around))
                if total >= THRESHOLD and not _overlaps(taken, start, end):
                    spans.append(Span(kind, start, end, total))
    return spans


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of personal data, one row for each row of ``docs``.

    Returns the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` over the
    spans of these four kinds as ``kind:start:end`` with commas between, and ``spans``, which
    lists those of all kinds.  A null or empty text has none.
    """

    def make() -> Callable[[bytes], tuple]:
        def report(text: bytes) -> tuple:
            spans = find(text.decode("utf-8", "replace"))
            base = [s for s in spans if s.kind in BASE_KINDS]
            counts = (sum(s.kind == kind for s in base) for kind in BASE_KINDS)
            return *counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

        return report

    fields = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return per_text(docs, make, fields, id_col, text_col)
