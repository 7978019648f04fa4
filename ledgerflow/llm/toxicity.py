"""Scores texts for abuse: a lexicon learned from labels, found despite misspellings and weighed by context."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.rows import per_text
from ledgerflow.session import checkpointed

#: At most so many labelled texts of each kind are used to weigh the signals.  Terms are learned from all.
LABELLED = 3_000
#: So many labelled ids at most are broadcast; with more, the texts are shuffled.
BROADCAST = 1_000_000
#: Lengths of word stems that can become terms, and how many terms there can be.
STEM_LENGTHS, TERMS = range(4, 13), 500
#: A term is in so many abusive texts at least, and is that much rarer in others.
LEAST_TEXTS, CONTRAST = 5, 20
#: A stem is lengthened while it still covers this part of its texts.
SAME = 0.95
#: One edit is allowed for so many letters of a term.
LETTERS_PER_EDIT = 5
#: Characters on either side of a term in which quotation marks are looked for.
CONTEXT = 80
#: Words, and automaton states, that a task remembers before it starts to remember anew.
REMEMBERED = 300_000

_WORD = re.compile(r"\w+")
_OPENED = re.compile(r"""(?:[«“„‘]|(?:^|(?<=\s))["'])[^"«»“”„]*$""")
_CLOSED = re.compile(r"""^[^"«»“”„]*["»”]""")


class FuzzyTrie:
    """Finds words that begin with a term, or nearly so.

    The terms form a trie.  A state holds the trie nodes that a word's letters so far can have
    led to, each with the edits needed: the Levenshtein automata of all terms at once.  States
    are worked out when a word first needs them.  The first letter must be right.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [-1]  # edits allowed for the term that ends at a node
        self.most = [-1]  # the largest number allowed below a node
        for term in terms:
            path = [0]
            for letter in term:
                if letter not in self.children[path[-1]]:
                    self.children[path[-1]][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                    self.most.append(-1)
                path.append(self.children[path[-1]][letter])
            edits = self.allowed[path[-1]] = len(term) // LETTERS_PER_EDIT
            for node in path:
                self.most[node] = max(self.most[node], edits)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.states: list[frozenset[tuple[int, int]]] = []
        self.moves: list[dict[str, int]] = []
        self.edits: list[int] = []
        self._number(frozenset())
        self._number(frozenset([(0, 0)]))

    def _number(self, state: frozenset[tuple[int, int]]) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.edits.append(min((edits for node, edits in state if edits <= self.allowed[node]), default=-1))
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.most[node] and edits < reached.get(node, 99):
                reached[node] = edits
                for child in self.children[node].values():
                    reach(child, edits + 1)  # a letter of the term is missing

        for node, edits in self.states[state]:
            for other, child in self.children[node].items():
                if other == letter:
                    reach(child, edits)
                elif node:
                    reach(child, edits + 1)
            if node:
                reach(node, edits + 1)
        return self._number(frozenset(reached.items()))

    def distance(self, word: str) -> int:
        """The fewest edits that make a term the word's beginning, or -1 if that needs too many."""
        if len(self.states) > REMEMBERED:
            self._forget()
        state, best = 1, -1
        for letter in word:
            following = self.moves[state].get(letter)
            if following is None:
                following = self.moves[state][letter] = self._move(state, letter)
            if not following:
                break
            state = following
            edits = self.edits[state]
            if edits == 0:
                return 0
            if edits > 0 and (best < 0 or edits < best):
                best = edits
        return best


def signals(terms: Iterable[str]) -> Callable[[str], tuple[float, float, float]]:
    """A function that weighs a text's terms: all unquoted ones, misspelled ones, and quoted ones.

    Misspelled terms are half of the first weight, so they count even if no label shows any.
    """
    trie = FuzzyTrie(terms)
    known: dict[str, int] = {}

    def weigh(text: str) -> tuple[float, float, float]:
        text = text.lower()
        words = set(_WORD.findall(text))
        if len(known) > REMEMBERED:
            known.clear()
        for word in words.difference(known):
            known[word] = trie.distance(word)
        hits = [word for word in words if known[word] >= 0]
        if not hits:
            return 0.0, 0.0, 0.0
        counts = [0, 0, 0]
        for m in re.finditer(r"\b(?:" + "|".join(hits) + r")\b", text):
            before, after = text[max(0, m.start() - CONTEXT) : m.start()], text[m.end() : m.end() + CONTEXT]
            quoted = _OPENED.search(before) and _CLOSED.search(after)
            counts[2 if quoted else known[m[0]] > 0] += 1
        plain, misspelled, quoted = map(math.log1p, counts)
        return plain + misspelled / 2, misspelled, quoted

    return weigh


def _stems(text: bytes) -> tuple[list[str]]:
    words = set(_WORD.findall(text.decode("utf-8", "replace").lower()))
    return (list({word[:size] for word in words for size in STEM_LENGTHS if len(word) >= size}),)


def surprise(marked: int, clean: int, share: float) -> float:
    """How unlikely so many abusive texts are for a stem that has nothing to do with abuse.

    Chernoff's bound of the chance, as a negative logarithm, if ``share`` of all texts are abusive.
    """
    n = marked + clean
    return marked * math.log(marked / n / share) + (clean * math.log(clean / n / (1 - share)) if clean else 0.0)


def learn_terms(texts: DataFrame, totals: dict[int, int]) -> list[str]:
    """Word stems that mark the texts labelled 1, from rows of ``label`` and ``text``.

    Among many stems some are in abusive texts only by chance.  Terms are those of which less
    than one is expected to be so.
    """
    stems = per_text(texts, lambda: _stems, "stems array<string>", "label").select("label", F.explode("stems").alias("stem"))
    marked = F.count_if(F.col("label") == 1)
    counts = stems.groupBy("stem").agg(marked.alias("marked"), (F.count("*") - marked).alias("clean"))
    rarer = F.col("clean") * CONTRAST * totals[1] <= F.col("marked") * totals[0]
    counts = checkpointed(counts.where(F.col("marked") + F.col("clean") >= LEAST_TEXTS))
    enough, share = math.log(max(1, counts.count())), totals[1] / (totals[0] + totals[1])
    telling = counts.where((F.col("marked") >= LEAST_TEXTS) & rarer)
    best = telling.orderBy(F.desc("marked"), "stem").limit(TERMS * len(STEM_LENGTHS)).collect()
    marks = {row["stem"]: row["marked"] for row in best if surprise(row["marked"], row["clean"], share) >= enough}
    terms = []
    for stem in sorted(marks, key=len):
        if any(stem[:size] in marks for size in range(1, len(stem))):
            continue
        while longer := max((s for s in marks if len(s) == len(stem) + 1 and s.startswith(stem)), key=marks.get, default=""):
            if marks[longer] < SAME * marks[stem]:
                break
            stem = longer
        terms.append(stem)
    return sorted(terms, key=lambda term: (-marks[term], term))[:TERMS]


def fit(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge; the constant comes last."""
    x = np.column_stack([values, np.ones(len(values))])
    beta = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * values.shape[1] + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, x.T @ (weights * (labels - p)) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """One row for each row of ``docs``: its id and ``score`` from 0 to 1, higher where abuse is likelier.

    ``labels`` has ids and 0 or 1.  All labelled texts teach the terms, and at most ``LABELLED`` of
    each kind, picked by a hash of their ids, the weights.  Without labels of both kinds every text gets
    the share of abusive ones among the labels, or 0.  Null texts count as empty.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(LABELLED) for label in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id").select("label", "text")
    terms: list[str] = []
    beta = np.array([0.0, 0.0, 0.0, 30.0 if sizes.get(1) and not sizes.get(0) else -30.0])
    if len(sizes) == 2:
        used = {label: min(LABELLED, size) for label, size in sizes.items()}
        ids = F.broadcast(known) if sum(sizes.values()) <= BROADCAST else known
        labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id")
        terms = learn_terms(labelled.select("label", "text"), sizes)

        def sample() -> Callable[[bytes], tuple]:
            weigh = signals(terms)
            return lambda text: weigh(text.decode("utf-8", "replace"))

        rows = per_text(texts, sample, "plain double, misspelled double, quoted double", "label").toPandas()
        label = rows.pop("label").to_numpy()
        weights = np.where(label == 1, sizes[1] / used[1], sizes[0] / used[0])
        if len(set(label)) == 2:
            beta = fit(rows.to_numpy(), label, weights / weights.mean())

    def make() -> Callable[[bytes], tuple]:
        weigh = signals(terms)

        def row(text: bytes) -> tuple[float]:
            total = float(np.dot(beta[:-1], weigh(text.decode("utf-8", "replace"))) + beta[-1])
            return (1 / (1 + math.exp(-max(-30.0, min(30.0, total)))),)

        return row

    return per_text(docs, make, "score double", id_col, text_col)
