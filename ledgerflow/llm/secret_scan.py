"""Secrets in texts: known forms by pattern, and strings that look drawn at random by their statistics."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from ledgerflow.llm.rows import per_text

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
#: Unbroken strings long enough for the tests to tell chance from language.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}")

#: Alphabets of the usual encodings, the smallest first.  A string is held to the first that has all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "-_",
}
#: Letters of European prose in percent, a to z.
_LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)
#: How likely each character is in names, words and paths.
_ORDINARY = (
    {c: 0.90 * p / 100.3 for c, p in zip(ascii_lowercase, _LETTERS)}
    | {c: 0.05 * p / 100.3 for c, p in zip(ascii_uppercase, _LETTERS)}
    | dict.fromkeys(digits, 0.01 / 10)
    | dict.fromkeys("+/_-", 0.04 / 4)
)
#: A string that a random one would differ from less than once in so many cases is not random.
LEVEL = 0.001
#: The share of wrong finds among all finds in a text that is aimed at.
FALSE_DISCOVERIES = 0.01


def _both_tails(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def uniformity(codes: list[int], size: int) -> float:
    """Chi-squared test of equal use of an alphabet: the chance that a random string is as uneven."""
    expected = len(codes) / size
    counts = Counter(codes)
    chi = sum((n - expected) ** 2 for n in counts.values()) / expected + (size - len(counts)) * expected
    free = size - 1
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))  # Wilson and Hilferty
    return math.erfc(z / math.sqrt(2)) / 2


def runs(codes: list[int], size: int) -> float:
    """Runs test: the chance that a random string changes between alphabet halves as rarely or often."""
    high = [2 * code >= size for code in codes]
    n, up = len(high), sum(high)
    down = n - up
    if not up or not down:
        return 2.0 ** (1 - n)
    mean = 2 * up * down / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    return _both_tails((1 + sum(a != b for a, b in zip(high, high[1:])) - mean) / spread)


def serial_correlation(codes: list[int]) -> float:
    """The chance that neighbours in a random string are as strongly correlated."""
    mean = sum(codes) / len(codes)
    parts = [code - mean for code in codes]
    total = sum(p * p for p in parts)
    if not total:
        return 0.0
    return _both_tails(sum(a * b for a, b in zip(parts, parts[1:])) / total * math.sqrt(len(codes)))


def chance_if_ordinary(string: str) -> float:
    """A bound on the chance that an ordinary string looks as random as this one.

    It is 1 for numbers and for strings that fail a test of randomness.  Else it is the inverse
    of how much likelier the string is as a random one in its encoding than as words, names or
    paths.  It falls with length, so short strings need stronger evidence.
    """
    string = string.rstrip("=")
    used = set(string)
    alphabet = next((a for a in ENCODINGS.values() if used <= set(a)), None)
    if alphabet is None or used <= set(digits):
        return 1.0
    place = {c: i for i, c in enumerate(alphabet)}
    codes = [place[c] for c in string]
    if min(uniformity(codes, len(alphabet)), runs(codes, len(alphabet)), serial_correlation(codes)) < LEVEL:
        return 1.0
    gain = -len(string) * math.log(len(alphabet)) - sum(math.log(_ORDINARY[c]) for c in string)
    return min(1.0, math.exp(-gain)) if gain < 700 else 0.0


def discoveries(chances: list[float], share: float = FALSE_DISCOVERIES) -> float:
    """The largest chance that still counts as a find (Benjamini and Hochberg), or -1."""
    ranked = sorted(chances)
    return max((p for i, p in enumerate(ranked, 1) if p <= share * i / len(ranked)), default=-1.0)


def find(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of each span, by start, then kind in the order of ``KINDS``.

    Offsets count code points, the end exclusive.  Spans of the known forms stay as they are;
    random strings are added where they overlap none of these.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    strings, k, reach = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while k < len(known) and known[k][0] < m.end():
            reach, k = max(reach, known[k][1]), k + 1
        if m.start() >= reach:
            strings.append(m)
    if strings:
        chances = [chance_if_ordinary(m[0]) for m in strings]
        limit = discoveries(chances)
        found += [(m.start(), 3, m.end()) for m, p in zip(strings, chances) if p <= limit]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of secrets, one row for each row of ``docs``.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` over the spans of
    these three kinds as ``kind:start:end`` with commas between, and ``spans``, which lists all.
    A null or empty text has none.
    """

    def make() -> Callable[[bytes], tuple]:
        def report(text: bytes) -> tuple:
            spans = [(kind, f"{kind}:{start}:{end}") for start, kind, end in find(text.decode("utf-8", "replace"))]
            base = ",".join(place for kind, place in spans if kind in BASE_KINDS)
            counts = (sum(kind == k for k, _ in spans) for kind in BASE_KINDS)
            return *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(place for _, place in spans)

        return report

    return per_text(docs, make, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", id_col, text_col)
