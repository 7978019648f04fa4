"""Ranked search by words over an index whose documents are grouped by length.

A word's part in a score depends on how often it occurs in the document and on the document's
normaliser, a whole number that grows with its length.  Documents with equal normalisers form a
stratum.  Within it, a word's documents are listed by how often it occurs, so each distinct part
is computed once, and the largest one bounds what the stratum can give.  Strata are visited from
the highest bound on, until no further one can reach the best documents found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import meet, number_of_parts
from ledgerflow.session import checkpointed, run_dir

#: Bytes of text, and documents, after which a block of the index is full.
BLOCK_BYTES, BLOCK_DOCS = 8 << 20, 16_384
#: How an index is stored.  A row holds a whole block, so Parquet has to look at the size of what it
#: gathers after each row, not only after every hundredth, and a few rows fill a row group.
STORED = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 8 << 20}
#: Queries in a part, on average.
QUERIES = 500
#: Strata visited in the first step; each step doubles them.
FIRST_VISIT = 8

#: Everything but digits, ASCII letters and characters beyond ASCII parts words; A to Z are lowered.
_WORDS = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
_INDEX = (
    "n_docs long, n_words long, ids binary, named binary, lengths binary, "
    "terms array<string>, n_docs_of array<long>, docs binary, times binary"
)


def _coded_words(texts: list[bytes]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of all texts, and the text that each comes from."""
    split = pc.ascii_split_whitespace(pa.array([text.translate(_WORDS) for text in texts], pa.large_string()))
    words, text_of = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    return text_of.filter(real).to_numpy(), words.filter(real).dictionary_encode()


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(ids: list[int | None], texts: list[bytes]) -> dict[str, list | pa.Array]:
    text_of, words = _coded_words(texts)
    n_terms = max(1, len(words.dictionary))
    pairs, times = np.unique(words.indices.to_numpy() + text_of * n_terms, return_counts=True)
    docs, terms = pairs // n_terms, pairs % n_terms
    order = np.argsort(terms, kind="stable")
    lengths = np.bincount(text_of, minlength=len(texts))
    return {
        "n_docs": [int((lengths > 0).sum())],
        "n_words": [int(lengths.sum())],
        "ids": [np.array([i or 0 for i in ids], "i8").tobytes()],
        "named": [np.array([i is not None for i in ids]).tobytes()],
        "lengths": [lengths.astype("i8").tobytes()],
        "terms": _one_list(words.dictionary.cast(pa.string())),
        "n_docs_of": _one_list(pa.array(np.bincount(terms, minlength=len(words.dictionary)), pa.int64())),
        "docs": [docs[order].astype("i4").tobytes()],
        "times": [times[order].astype("i4").tobytes()],
    }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """An index of all texts: each row covers a block of documents, with its words and where they occur.

    It can be stored as a table, with the options ``STORED``, and searched many times.
    """
    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string").cast("binary"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES or len(ids) == BLOCK_DOCS:
                    yield pa.RecordBatch.from_pydict(_block(ids, texts), schema=arrow)
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pydict(_block(ids, texts), schema=arrow)

    numbers, data = pa.int64(), pa.binary()
    arrow = pa.schema(
        [("n_docs", numbers), ("n_words", numbers), ("ids", data), ("named", data), ("lengths", data)]
        + [("terms", pa.list_(pa.string())), ("n_docs_of", pa.list_(numbers)), ("docs", data), ("times", data)]
    )
    return source.mapInArrow(build, _INDEX)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Strata:
    """What one block of the index holds of some words, by word, stratum and number of occurrences."""

    def __init__(self, row: dict, wanted: pa.Array, n_docs: int, n_words: int):
        """``row`` holds a block as in the index, its lists as Arrow values."""
        lengths = np.frombuffer(row["lengths"], "i8")
        self.ids, self.named = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["named"], bool)
        normalisers, stratum_of = np.unique(75 + 25 * lengths * n_docs // n_words, return_inverse=True)
        self.n_strata = len(normalisers)

        sizes = row["n_docs_of"].values.to_numpy()
        place = pc.index_in(wanted, row["terms"].values)
        known = np.flatnonzero(place.is_valid())
        place = place.drop_null().to_numpy()
        entries = _ranges((np.cumsum(sizes) - sizes)[place], sizes[place])
        word = np.repeat(known, sizes[place])
        docs, times = np.frombuffer(row["docs"], "i4")[entries], np.frombuffer(row["times"], "i4")[entries].astype("i8")
        order = np.lexsort((times, stratum_of[docs], word))
        self.docs, times, word, stratum = docs[order], times[order], word[order], stratum_of[docs][order]

        # A run has one word, stratum and number of occurrences; a list has one word and stratum.
        new_list = np.diff(word, prepend=-1).astype(bool) | np.diff(stratum, prepend=-1).astype(bool)
        starts = np.flatnonzero(new_list | np.diff(times, prepend=-1).astype(bool))
        self.run_starts, self.run_sizes = starts, np.diff(starts, append=len(times))
        self.parts = 10**9 * times[starts] // (1000 * times[starts] + 12 * normalisers[stratum[starts]])
        lists = np.flatnonzero(new_list[starts])
        self.list_starts, self.list_sizes = lists, np.diff(lists, append=len(starts))
        self.list_strata = stratum[starts][lists]
        self.bounds = self.parts[lists + self.list_sizes - 1] if len(lists) else lists
        self.first_list = np.searchsorted(word[starts][lists], np.arange(len(wanted) + 1))

    def best(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the ``k`` highest scores above 0, equal ones by id, and these scores."""
        sizes = self.first_list[words + 1] - self.first_list[words]
        lists, weights = _ranges(self.first_list[words], sizes), np.repeat(weights, sizes)
        strata = self.list_strata[lists]
        limits = np.zeros(self.n_strata, "i8")
        np.add.at(limits, strata, weights * self.bounds[lists])
        order = np.argsort(-limits, kind="stable")
        turn = np.empty_like(order)
        turn[order] = np.arange(len(order))
        found, scores = np.zeros(0, "i8"), np.zeros(0, "i8")
        first, step = 0, FIRST_VISIT
        while first < len(order) and limits[order[first]] > 0 and (len(found) < k or limits[order[first]] >= scores[-1]):
            now = (turn[strata] >= first) & (turn[strata] < first + step)
            these = lists[now]
            runs = _ranges(self.list_starts[these], self.list_sizes[these])
            parts = np.repeat(weights[now], self.list_sizes[these]) * self.parts[runs]
            docs, place = np.unique(self.docs[_ranges(self.run_starts[runs], self.run_sizes[runs])], return_inverse=True)
            sums = np.zeros(len(docs), "i8")
            np.add.at(sums, place, np.repeat(parts, self.run_sizes[runs]))
            good = (sums > 0) & self.named[docs]
            found, scores = np.concatenate([found, docs[good]]), np.concatenate([scores, sums[good]])
            top = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[top], scores[top]
            first, step = first + step, 2 * step
        return found, scores


def _search(n_docs: int, n_words: int, k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number] for name in batch.schema.names}
                row |= {name: row[name].as_py() for name in ("ids", "named", "lengths", "docs", "times", "queries")}
                terms, place = np.unique([term for query in row["queries"] for term in query["terms"]], return_inverse=True)
                strata = _Strata(row, pa.array(terms.tolist(), pa.string()), n_docs, n_words)
                start = 0
                for query in row["queries"]:
                    end = start + len(query["terms"])
                    docs, scores = strata.best(place[start:end], np.array(query["weights"], "i8"), k)
                    start = end
                    if len(docs):
                        columns = [np.full(len(docs), query["code"]), strata.ids[docs], scores]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["code", "doc_id", "score"])

    return work


def search(index: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query text, equal scores by ascending id.

    With N documents that have words, L words in them all, and n in one document, its normaliser
    m is ``75 + (25*n*N) div L``.  A word that occurs tf times in it and in df documents adds
    ``w * ((1000000000*tf) div (1000*tf + 12*m))`` each time that the query has it, with
    ``w = floor(1000*ln((2*N+2)/(2*df+1)))``.

    Returns the query's id, ``rank``, ``doc_id`` and ``score``.  Queries that agree in id and text
    count once; a null or empty text finds nothing.  Each row of the documents is ranked, also
    if it repeats another; those without an id count in N, L and df, but are not returned.
    """
    totals = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, n_words = (value or 0 for value in totals)
    text = F.translate(F.col(text_col).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    items = queries.select(F.col(id_col).alias("item"), text.alias("text"), F.xxhash64(id_col, text_col).alias("code")).distinct()
    terms = F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    asked = items.select("code", F.explode(terms).alias("term")).groupBy("code", "term").agg(F.count("*").alias("repeats"))
    asked = checkpointed(asked)
    held = index.select(F.explode(F.arrays_zip("terms", "n_docs_of")).alias("held")).select("held.*")
    found = held.join(asked.select(F.col("term").alias("terms")).distinct(), "terms").groupBy("terms").agg(F.sum("n_docs_of").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = asked.join(found, F.col("term") == F.col("terms")).select("code", "term", (weight * F.col("repeats")).alias("weight"))
    each = weighted.groupBy("code").agg(F.collect_list(F.struct("term", "weight")).alias("words"))
    parts = number_of_parts(items.count(), QUERIES)
    query = F.struct("code", F.col("words.term").alias("terms"), F.col("words.weight").alias("weights"))
    packed = each.groupBy(F.pmod("code", F.lit(parts)).cast("int").alias("part")).agg(F.collect_list(query).alias("queries"))

    # Blocks are searched where they are read: a shuffle would first gather and sort all those of a task.
    hits = meet(index, checkpointed(packed), parts, _search(n_docs, n_words, k), "code long, doc_id long, score long")
    order = Window.partitionBy("code").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("code", "item"), "code").select(F.col("item").alias(id_col), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``search`` over a new index of ``docs``, which is stored in the shared work folder."""
    path = run_dir(docs.sparkSession, "text-index")
    build_index(docs).write.options(**STORED).parquet(path)
    return search(docs.sparkSession.read.parquet(path), queries, k)
