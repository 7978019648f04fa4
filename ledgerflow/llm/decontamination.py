"""Finding and removing passages of test items in training texts, with a suffix automaton of the items."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.rows import columns_of, per_text

#: Words in a row that count as taken from an item; a shorter item counts as a whole.
WINDOW = 10
#: Item words in one automaton.  More items are matched by several, one after the other.
BLOCK_WORDS = 500_000
#: A text with a larger part of its words hit is dropped as a whole.
MAX_COVERAGE = 0.5

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A to Z and turns all other ASCII characters but digits and letters into spaces.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and characters beyond ASCII."""
    return text.translate(_NORMAL).split()


class Automaton:
    """A generalised suffix automaton over the words of test items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.number.setdefault(word, len(self.number)) for word in words]) for item, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min([window, *(len(codes) for _, codes in coded)])
        #: Items by the state that their windows end in, each with the window's length.
        self.items_at: dict[int, tuple[int, set[str]]] = {}
        for item, codes in coded:
            size = min(window, len(codes))
            for state in self._windows(codes, size):
                self.items_at.setdefault(state * (window + 1) + size, (size, set()))[1].add(item)
        self.sizes = sorted({key % (window + 1) for key in self.items_at})

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            known = self.next[last][code]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        new = self._add({}, self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.next[last][code]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        return new

    def _add(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _split(self, state: int, code: int, known: int) -> int:
        copy = self._add(dict(self.next[known]), self.length[state] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while state >= 0 and self.next[state].get(code) == known:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _steps(self, codes: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state of the longest match that ends there, and its length."""
        state = matched = 0
        for code in codes:
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state, matched = self.next[state][code], matched + 1
            yield state, matched

    def _shortened(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _windows(self, codes: list[int], size: int) -> Iterator[int]:
        for state, matched in self._steps(codes):
            if matched >= size:
                yield self._shortened(state, size)

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside a window of an item, and the items with such windows."""
        hit, found = np.zeros(len(words), bool), set()
        codes = np.fromiter(map(self.number.get, words, repeat(-1)), "i8", len(words))
        edges = np.flatnonzero(np.diff(codes >= 0, prepend=False, append=False))
        for start, stop in zip(edges[::2], edges[1::2]):
            if stop - start < self.shortest:
                continue
            for end, (state, matched) in enumerate(self._steps(codes[start:stop].tolist()), start + 1):
                for size in self.sizes:
                    if matched < size:
                        break
                    items = self.items_at.get(self._shortened(state, size) * (self.window + 1) + size)
                    if items:
                        hit[end - size : end] = True
                        found |= items[1]
        return hit, found


def automata(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> list[Automaton]:
    """Automata for all items, each for ``BLOCK_WORDS`` words or one longer item."""
    built, block, size = [], [], 0
    texts = items.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    for item, text in texts.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        words = words_of(bytes(text))
        if block and size + len(words) > BLOCK_WORDS:
            built.append(Automaton(block, window))
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    return [*built, Automaton(block, window)]


def _match_all(parts: list[Automaton], text: bytes) -> tuple[np.ndarray, set[str]]:
    words = words_of(text)
    hit, found = np.zeros(len(words), bool), set()
    for part in parts:
        more, items = part.match(words)
        hit |= more
        found |= items
    return hit, found


def report(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """How much of each text comes from test items, one row for each row of ``docs``.

    Returns the id, ``n_words``, ``n_hit`` words inside windows of items, ``n_items`` with such
    windows, ``items_sha256`` over their ids in order with commas between, and
    ``contaminated``.  Null texts have no words.  Items with a null id or text are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automata(items, item_id_col, item_text_col))

    def make() -> Callable[[bytes], tuple]:
        def row(text: bytes) -> tuple:
            hit, found = _match_all(shared.value, text)
            n_hit = int(hit.sum())
            return len(hit), n_hit, len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), n_hit > 0

        return row

    fields = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return per_text(docs, make, fields, id_col, text_col)


def cut(parts: list[Automaton], text: bytes, max_coverage: float = MAX_COVERAGE) -> bytes | None:
    """The text without the words that come from test items, or None if too many of its words do."""
    hit, _ = _match_all(parts, text)
    if not hit.any():
        return text
    if hit.mean() > max_coverage:
        return None
    places = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    kept, free = [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(text[free : places[first][0]])
        free = places[last - 1][1]
    return b"".join([*kept, text[free:]])


def clean(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the passages of test items, and without the texts that mostly consist of them.

    All columns stay as they are but the text.  Null and empty texts are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automata(items, item_id_col, item_text_col))

    def make() -> Callable[[bytes], tuple]:
        def row(text: bytes) -> tuple:
            left = cut(shared.value, text)
            return left is None, None if left is None or left == text else left.decode("utf-8", "replace")

        return row

    packed = docs.select(F.struct(*columns_of(docs)).alias("doc"), F.col(text_col).alias("body"))
    marked = per_text(packed, make, "dropped boolean, shorter string", "doc", "body").where("not dropped")
    text = F.coalesce("shorter", f"doc.`{text_col}`")
    return marked.select(*(text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))
