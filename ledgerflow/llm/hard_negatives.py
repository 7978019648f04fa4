"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Scores are inner products of vectors whose components are whole numbers.  The best rows of a
block are found with Fagin's threshold algorithm: rows are read from lists sorted by one
component each, from the end that suits the sign of the anchor's component.  No row that is
still unread can score more than the last values read would give together, and reading stops
once this is strictly less than every window's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import meet, number_of_parts, spread, usable
from ledgerflow.session import checkpointed

#: Rows in a block, and anchors in a part of them, on average.
BLOCK, ANCHORS = 4096, 1024
#: Anchors that read a block side by side.
TOGETHER = 256
#: List entries read in the first step, and how many times more in each further one.
FIRST_READ, DEEPER = 32, 4

_NONE = np.iinfo("i8").min
_LOW, _HIGH = -(2**62), 2**62


class _Block:
    """Rows in order of their ids, with a sorted list for each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        by_value = np.argsort(self.vectors, axis=0, kind="stable")
        self.ranks = np.empty_like(by_value)
        np.put_along_axis(self.ranks, by_value, np.arange(len(ids))[:, None], axis=0)
        self.sorted = np.take_along_axis(self.vectors, by_value, axis=0)
        self.largest = float(np.abs(self.vectors).max(initial=0))

    def products(self, rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Exact scores; floating point serves while no sum can pass 2**53, and is much faster."""
        if self.largest * float(np.abs(anchors).max(initial=0)) * anchors.shape[1] < 2**53:
            return anchors.astype("f8") @ self.vectors[rows].T.astype("f8")
        return anchors @ self.vectors[rows].T

    def best(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
        """The best ``k`` rows for each anchor and window as ``score * n + n - 1 - row``, or ``_NONE``.

        ``low`` and ``high`` bound the scores; they have a row for each anchor and a column for
        each of its windows.  ``same`` tells whether rows have the anchor's label or another one.
        """
        n, windows = len(self.ids), low.shape[1]
        found = np.full((len(anchors), windows, k), _NONE)
        known, scored, scores = np.zeros((len(anchors), n), bool), np.zeros(n, bool), None
        reading = np.flatnonzero((low <= high).any(1))
        up, down = (anchors > 0).astype("f4"), (anchors < 0).astype("f4")
        needed, depth = np.where(low > high, _HIGH, low), FIRST_READ
        while len(reading):
            if depth < n:
                read = up[reading] @ (self.ranks >= n - depth).T.astype("f4") + down[reading] @ (self.ranks < depth).T.astype("f4") > 0
            else:
                read = np.ones((len(reading), n), bool)
            rows = np.flatnonzero(read.any(0) & ~scored)
            products = self.products(rows, anchors)
            if scores is None:
                scores = np.full(known.shape, -np.inf if products.dtype == "f8" else _NONE, products.dtype)
            scores[:, rows], scored[rows] = products, True

            # What is read for the first time, and good enough for some window.
            place, row = np.nonzero(read & ~known[reading] & (scores[reading] >= needed[reading].min(1)[:, None]))
            known[reading] |= read
            anchor = reading[place]
            fits = ((self.labels[row] == labels[anchor]) == same) & (self.ids[row] != ids[anchor])
            row, anchor = row[fits], anchor[fits]
            score = scores[anchor, row].astype("i8")
            for w in range(windows):
                inside = (score >= needed[anchor, w]) & (score <= high[anchor, w])
                self._keep_best(found[:, w], anchor[inside], score[inside] * n + (n - 1 - row[inside]))
            needed = np.where((found[:, :, -1] == _NONE) | (low > high), needed, found[:, :, -1] // n)
            if depth >= n:
                break
            last = np.where(anchors[reading] > 0, self.sorted[n - depth], self.sorted[depth - 1])
            limit = (last * anchors[reading]).sum(1)
            reading = reading[limit >= needed[reading].min(1)]
            depth *= DEEPER
        return found

    @staticmethod
    def _keep_best(found: np.ndarray, anchor: np.ndarray, keys: np.ndarray) -> None:
        """Puts keys among the best ones of their anchors, which are in descending order."""
        order = np.lexsort((-keys, anchor))
        anchor, keys = anchor[order], keys[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        top, k = rank < found.shape[1], found.shape[1]
        new = np.full_like(found, _NONE)
        new[anchor[top], rank[top]] = keys[top]
        found[:] = np.sort(np.hstack([found, new]))[:, : -k - 1 : -1]


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, "i8").reshape(rows, -1)


def _search(same: bool, k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["anchor_width"]:
                    continue
                ids, anchor_ids = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["anchor_ids"], "i8")
                block = _Block(ids, np.frombuffer(row["labels"], "i8"), _matrix(row["vectors"], len(ids)))
                codes, labels = np.frombuffer(row["codes"], "i8"), np.frombuffer(row["anchor_labels"], "i8")
                low, high = _matrix(row["low"], len(codes)), _matrix(row["high"], len(codes))
                vectors = _matrix(row["anchor_vectors"], len(codes))
                for start in range(0, len(codes), TOGETHER):
                    part = slice(start, start + TOGETHER)
                    found = block.best(vectors[part], anchor_ids[part], labels[part], same, low[part], high[part], k)
                    anchor, window, place = np.nonzero(found != _NONE)
                    keys = found[anchor, window, place]
                    columns = [codes[part][anchor], window, block.ids[len(ids) - 1 - keys % len(ids)], keys // len(ids)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["code", "window", "id", "score"])

    return work


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """The numbers of a column of numbers, or of lists of them, one after the other."""
    return (column.combine_chunks().flatten() if pa.types.is_list(column.type) else column).to_numpy()


def _packed(rows: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """One row for each group of ``rows``, with the numbers of each of ``columns`` as bytes."""
    outputs = list(columns.values())
    key_types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)

    def pack(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1)
        data = {k: first[k] for k in keys}
        data |= {out: pa.array([_numbers(table[name]).tobytes()], pa.binary()) for name, out in columns.items()}
        return pa.table(data)

    return rows.groupBy(*keys).applyInArrow(pack, f"{key_types}, " + ", ".join(f"{o} binary" for o in outputs))


def _anchor_parts(anchors: DataFrame, parts: int) -> DataFrame:
    """Anchors of one length of vector in parts; ``low`` and ``high`` hold the windows."""
    numbered = anchors.withColumn("part", F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int")).withColumnRenamed("width", "anchor_width")
    names = {"code": "codes", "id": "anchor_ids", "label": "anchor_labels", "vector": "anchor_vectors", "low": "low", "high": "high"}
    return _packed(numbered, ["part", "anchor_width"], names)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The hard negatives of each anchor and each of its positives.

    A component x counts as ``floor(scale * x)``.  An anchor's positives are the ``positives``
    other rows of its label that score highest with it, equal scores by ascending id.  Its
    negatives for a positive are the ``negatives`` rows of other labels that score highest
    among those with ``least`` to ``most`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows without an id, a label or a whole vector of finite numbers take no
    part, and vectors of different lengths are not compared.  Rows that agree in id, label and
    vector count once; rows that share only the id are not compared with each other.  Ids and
    labels are whole numbers.  Scores must stay below 2**50.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    plain = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(F.col(vector_col)))
    plain = plain.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor")
    ).distinct()
    plain = checkpointed(plain.select("*", F.size("vector").alias("width"), F.xxhash64("id", "label", "vector").alias("code")))
    counts = plain.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, parts = number_of_parts(counts[0], BLOCK), number_of_parts(counts[1], ANCHORS)
    dealt = plain.withColumn("block", F.pmod("code", F.lit(blocks)))
    packed = _packed(dealt, ["block", "width"], {"id": "ids", "label": "labels", "vector": "vectors"})
    packed = checkpointed(spread(packed, blocks))

    def best(anchors: DataFrame, same: bool, k: int) -> DataFrame:
        queries = checkpointed(_anchor_parts(anchors, parts))
        found = meet(packed, queries, parts, _search(same, k), "code long, window long, id long, score long")
        order = Window.partitionBy("code", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = plain.where("is_anchor").drop("is_anchor")
    everything = anchors.select("*", F.array(F.lit(_LOW)).alias("low"), F.array(F.lit(_HIGH)).alias("high"))
    chosen = checkpointed(best(everything, True, positives).select("code", F.struct("rank", "id", "score").alias("positive")))

    # Each anchor has one window for each positive, and empty ones if it has fewer.
    windows = chosen.groupBy("code").agg(F.array_sort(F.collect_list("positive")).alias("positives"))

    def bounds(of_score, without: int) -> Column:
        known = F.transform("positives", lambda p: of_score(p["score"]))
        return F.concat(known, F.array_repeat(F.lit(without), F.lit(positives) - F.size("positives")))

    low = bounds(lambda score: -F.floor(-score * least / 100), _HIGH)
    high = bounds(lambda score: F.floor(score * most / 100), _LOW)
    found = best(anchors.join(windows, "code").select(*anchors.columns, low.alias("low"), high.alias("high")), False, negatives)
    named = chosen.join(anchors.select("code", F.col("id").alias("anchor_id")), "code").withColumn("window", F.col("positive.rank") - 1)
    return found.join(named, ["code", "window"]).select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
