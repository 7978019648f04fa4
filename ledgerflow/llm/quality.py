"""Quality rules: an ordered list of threshold rules, learned from labelled texts, that rejects junk."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.rows import columns_of, per_text

#: What is measured of a text.  Counts are of code points unless they name something else.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_digits", "n_marks", "n_distinct_words", "n_same_as_last", "n_lines",
)
#: What rules test: one measure for each unit of another.
SHARES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "upper_case": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "same_as_last_word": ("n_same_as_last", "n_words"),
}
#: Fewer words, or a larger part of them in repeated three-word windows, always fail.
MIN_WORDS, MAX_REPEATED = 50, 0.5

#: At most so many labelled texts are used to learn rules.
LABELLED = 50_000
#: Thresholds tried for each share; conditions in a rule; rules in a list.
CUTS, CONDITIONS, RULES = 32, 3, 20
#: A rule must be right for this part of the texts that it rejects, among those kept back for pruning.
PRECISION = 0.9

_SYMBOLS, _MARKS = b"#*$%&|<>", b"!?.,;:"
_DIGITS = b"0123456789"


class Condition(NamedTuple):
    """``share`` is over the threshold, or not over it."""

    share: str
    over: bool
    threshold: float


Rule = tuple[Condition, ...]


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    if not words:
        return (0,) * len(MEASURES)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    repeated = np.zeros(len(ids), bool)
    if len(ids) > 3:
        pairs = np.unique(ids[:-2] * len(numbers) + ids[1:-1], return_inverse=True)[1]
        _, windows, times = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        again = times[windows] > 1
        for shift in range(3):
            repeated[shift : len(again) + shift] |= again
    joined = b"".join(words)

    def count(characters: bytes) -> int:
        return len(joined) - len(joined.translate(None, characters))

    string = joined.decode("utf-8", "replace")
    return (
        len(words), len(string), count(_SYMBOLS), len(lines) - len(set(lines)), int(repeated.sum()),
        len(re.findall("[A-ZÀ-ÖØ-Þ]", string)), count(_DIGITS), count(_MARKS), len(numbers),
        int((ids[1:] == ids[:-1]).sum()), len(lines),
    )


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``MEASURES``, all zero for a text without words."""

    def make() -> Callable[[bytes], tuple]:
        return measure

    return per_text(docs, make, ", ".join(f"{name} long" for name in MEASURES), id_col, text_col)


def _holds(values: np.ndarray, condition: Condition) -> np.ndarray:
    column = values[:, list(SHARES).index(condition.share)]
    return (column > condition.threshold) == condition.over


def _covered(values: np.ndarray, rule: Rule) -> np.ndarray:
    covered = np.ones(len(values), bool)
    for condition in rule:
        covered &= _holds(values, condition)
    return covered


def _grow(values: np.ndarray, junk: np.ndarray) -> Rule:
    """Adds the condition with the largest gain in information until only junk is covered."""
    rule: Rule = ()
    while len(rule) < CONDITIONS and not junk.all():
        best, gained, before = None, 0.0, np.log2(junk.mean())
        for i, share in enumerate(SHARES):
            for cut in np.unique(np.quantile(values[:, i], np.linspace(0, 1, CUTS))):
                over = values[:, i] > cut
                for side, mask in ((True, over), (False, ~over)):
                    hits = (junk & mask).sum()
                    gain = hits * (np.log2(hits / mask.sum()) - before) if hits else 0.0
                    if gain > gained:
                        best, gained = Condition(share, side, float(cut)), gain
        if best is None:
            break
        rule += (best,)
        inside = _holds(values, best)
        values, junk = values[inside], junk[inside]
    return rule


def _worth(values: np.ndarray, junk: np.ndarray, rule: Rule) -> float:
    covered = _covered(values, rule)
    right = (junk & covered).sum()
    return float((2 * right - covered.sum()) / max(1, covered.sum()))


def learn(values: np.ndarray, junk: np.ndarray) -> list[Rule]:
    """Rules that cover junk one after the other.

    ``values`` has a row for each text and a column for each of ``SHARES``.  Two thirds of the
    rows grow a rule; the rest prune its last conditions and decide whether it is good enough.
    What a rule covers is taken away before the next one grows.
    """
    rules: list[Rule] = []
    back = np.arange(len(values)) % 3 == 2
    while len(rules) < RULES and junk[~back].any() and junk[back].any():
        grown = _grow(values[~back], junk[~back])
        if not grown:
            break
        rule = max((grown[:n] for n in range(1, len(grown) + 1)), key=lambda r: (_worth(values[back], junk[back], r), -len(r)))
        covered = _covered(values, rule)
        if not (covered & back).any() or junk[covered & back].mean() < PRECISION:
            break
        rules.append(rule)
        values, junk, back = values[~covered], junk[~covered], back[~covered]
    return rules


def share(name: str) -> Column:
    part, whole = SHARES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def verdict(rules: list[Rule]) -> Column:
    """The rules as one conditional expression over ``MEASURES``: false where the first that applies rejects."""
    kept = F.when(F.lit(False), False)
    for rule in rules:
        applies = F.lit(True)
        for condition in rule:
            over = share(condition.share) > condition.threshold
            applies = applies & (over if condition.over else ~over)
        kept = kept.when(applies, False)
    return kept.otherwise(True)


def learn_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> list[Rule]:
    """Rules from the texts whose label is 0 for junk or 1.

    At most ``LABELLED`` texts are used, picked by a hash of their ids.  Without labels of both
    kinds there are no rules.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
    picked = F.broadcast(known.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(LABELLED))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id")
    rows = measures(texts.select(F.struct("id", "label").alias("row"), "text"), "row", "text").select("row.*", *(share(name).alias(name) for name in SHARES))
    sample = rows.orderBy(F.xxhash64("id"), *SHARES).drop("id").toPandas()
    return learn(sample[list(SHARES)].to_numpy("f8"), sample["label"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``MEASURES``, ``base_failed`` and ``kept``.

    A text with too few words or too many repeated ones has ``base_failed``.  Others are kept
    unless a rule learned from ``labels`` rejects them.  Null and empty texts fail.
    """
    return _judged(docs, learn_rules(docs, labels, id_col, text_col), id_col, text_col)


def _judged(docs: DataFrame, rules: list[Rule], id_col: str, text_col: str) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measures(docs, id_col, text_col).select("*", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    packed = docs.select(F.struct(*columns_of(docs)).alias("doc"), F.col(text_col).alias("text"))
    return _judged(packed, learn_rules(docs, labels, id_col, text_col), "doc", "text").where("kept").select("doc.*")
