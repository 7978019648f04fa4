"""Near-duplicate embeddings by cosine: exact pairs from the dual traversal of cover trees.

The upper level of the tree is laid over the whole table: vectors belong to the cell of their
nearest centre, and each cell has a covering radius.  Pairs of cells are dropped or taken whole
by these radii.  Only the others meet, in blocks of bounded size, where ``cover_tree`` goes on
below them.  Pairs of vectors are never written: links are counted where they are found, and
connected by few edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.blocks import usable
from ledgerflow.llm.components import components
from ledgerflow.llm.cover_tree import Links, bounds, distances, radius_of
from ledgerflow.session import checkpointed

#: Vectors in a block, on average at most; one task compares two blocks.
BLOCK = 8192
#: Cells in the whole table, on average at most; their centres are sent to every task.
CELLS = 2000

_VECTORS = "label long, width int, key long, copies long, vector array<double>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one.  Scaling by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _vectors(column: pa.ListArray | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(rows, -1))


@dataclass
class _Cells:
    """The cells of vectors with one label and width, as far as it has centres."""

    centres: np.ndarray
    first: int  # the number of its first cell
    radii: np.ndarray = field(default_factory=lambda: np.zeros(0))
    blocks: np.ndarray = field(default_factory=lambda: np.zeros(0, "i8"))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, "i8"))
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, "i8"))

    def measure(self, reach: float) -> None:
        self.whole, self.open = bounds(distances(self.centres, self.centres), self.radii, self.radii, reach)
        np.fill_diagonal(self.whole, 2 * self.radii < reach - 1e-6)
        np.fill_diagonal(self.open, ~np.diag(self.whole))
        used = self.blocks > 0
        self.whole &= used[:, None] & used
        self.open &= used[:, None] & used
        self.first_block = np.cumsum(self.blocks) - self.blocks


def _by_space(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """Each batch parted by label and width, as only such vectors are compared."""
    for batch in batches:
        labels, widths = batch.column("label").to_numpy(), batch.column("width").to_numpy()
        order = np.lexsort((widths, labels))
        changes = np.flatnonzero(np.diff(labels[order]).astype(bool) | np.diff(widths[order]).astype(bool)) + 1
        for rows in np.split(order, changes):
            if len(rows):
                yield (int(labels[rows[0]]), int(widths[rows[0]])), pa.Table.from_batches([batch]).take(pa.array(rows))


def _centres(unique: DataFrame, block: int) -> dict[tuple[int, int], _Cells]:
    """About one vector in half a block, chosen by a hash, but about ``CELLS`` in the whole table at most."""
    step = max(1, block // 2, unique.count() // CELLS)
    chosen = unique.where(F.pmod(F.xxhash64("key", F.lit("centre")), F.lit(step)) == 0).orderBy("label", "width", "key").toArrow()
    cells, first = {}, 0
    for space, rows in _by_space(chosen.to_batches()):
        if space in cells:  # a later batch with more of the same
            cells[space].centres = np.concatenate([cells[space].centres, _vectors(rows["vector"], len(rows))])
        else:
            cells[space] = _Cells(_vectors(rows["vector"], len(rows)), 0)
    for space in cells.values():
        space.first, first = first, first + len(space.centres)
    return cells


def _place(unique: DataFrame, cells: dict[tuple[int, int], _Cells]) -> DataFrame:
    """Adds each vector's ``cell``, -1 where its label has no centre, and its distance ``apart`` from the centre."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows in _by_space(batches):
            cell, apart = np.full(len(rows), -1), np.zeros(len(rows))
            if space in cells:
                all_apart = distances(_vectors(rows["vector"], len(rows)), cells[space].centres)
                cell, apart = all_apart.argmin(1) + cells[space].first, all_apart.min(1)
            yield from rows.append_column("cell", pa.array(cell, pa.int64())).append_column("apart", pa.array(apart)).to_batches()

    return unique.mapInArrow(place, f"{_VECTORS}, cell long, apart double")


def _measure(placed: DataFrame, cells: dict[tuple[int, int], _Cells], reach: float, block: int) -> None:
    """What is in each cell: one row for each centre comes to the driver."""
    stats = placed.where("cell >= 0").groupBy("cell").agg(F.count("*"), F.sum("copies"), F.max("apart"), F.min("key"))
    found = {row[0]: row[1:] for row in stats.collect()}
    for space in cells.values():
        rows = [found.get(space.first + i, (0, 0, 0.0, 0)) for i in range(len(space.centres))]
        counts, weights, radii, keys = zip(*rows)
        space.blocks, space.weights = -(-np.array(counts) // block), np.array(weights)
        space.radii, space.keys = np.array(radii), np.array(keys)
        space.measure(reach)


def _meetings(placed: DataFrame, cells: dict[tuple[int, int], _Cells]) -> DataFrame:
    """Each vector once for each pair of blocks, ``a`` and ``b``, in which it is compared."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows in _by_space(batches):
            copies = rows.select(["label", "width", "key", "copies", "vector"])
            if space not in cells:
                zeros = pa.array(np.zeros(len(rows), "i8"))
                yield from copies.append_column("a", zeros).append_column("b", zeros).append_column("own", zeros).to_batches()
                continue
            of = cells[space]
            cell, key = rows["cell"].to_numpy() - of.first, rows["key"].to_numpy()
            own = of.first_block[cell] + (key.astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype("i8") % of.blocks[cell]
            for other in np.flatnonzero(of.blocks):
                there = np.flatnonzero(of.open[cell, other])
                for number in range(of.first_block[other], of.first_block[other] + of.blocks[other]) if len(there) else ():
                    mine = own[there]
                    sent = copies.take(pa.array(there))
                    for name, values in ("a", np.minimum(mine, number)), ("b", np.maximum(mine, number)), ("own", mine):
                        sent = sent.append_column(name, pa.array(values, pa.int64()))
                    yield from sent.to_batches()

    return placed.mapInArrow(send, f"{_VECTORS}, a long, b long, own long")


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        keys, own = table["key"].to_numpy(), table["own"].to_numpy()
        links = Links(_vectors(table["vector"], len(table)), table["copies"].to_numpy(), least)
        first = own == table["a"][0].as_py()
        sides = [links.tree(np.flatnonzero(side)) for side in (first, ~first) if side.any()]
        if table["a"][0] == table["b"][0]:
            links.join(sides[0], sides[0])
        elif len(sides) == 2:
            links.join(*sides)
        linked = np.flatnonzero(links.counts)
        return pa.table({"key": keys[linked], "n": links.counts[linked], "other": keys[links.roots()[linked]]})

    return compare


def _taken_whole(placed: DataFrame, cells: dict[tuple[int, int], _Cells]) -> DataFrame:
    """The links of vectors in cells of which all pairs are linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows in _by_space(batches):
            if space not in cells or not cells[space].whole.any():
                continue
            of = cells[space]
            cell, key = rows["cell"].to_numpy() - of.first, rows["key"].to_numpy()
            n = of.whole[cell] @ of.weights - np.where(of.whole[cell, cell], rows["copies"].to_numpy(), 0)
            some = np.flatnonzero(of.whole[cell].any(1))
            if len(some):  # linked with the first vector of one such cell, which is linked with those of the others
                columns = key[some], n[some], of.keys[of.whole[cell[some]].argmax(1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "n", "other"])
            for place in np.flatnonzero(key == of.keys[cell]):
                others = of.keys[of.whole[cell[place]]]
                columns = np.full(len(others), key[place]), np.zeros(len(others), "i8"), others
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "n", "other"])

    return placed.mapInArrow(count, "key long, n long, other long")


def near_duplicates(
    rows: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", block: int = BLOCK
) -> DataFrame:
    """One row for each row of ``rows``: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine is ``least`` or more.
    ``n_links`` counts the other rows linked with a row, and ``component_id`` is the smallest id
    that can be reached over links; ``kept`` tells whether this is the row's own.  Ids and labels
    are whole numbers.  Rows without an id or label, and vectors that are null, zero, or hold null
    or non-finite numbers, have no links.  Vectors of different lengths are not linked.  Rows that
    repeat are linked with each other; those that share an id share its links.
    """
    vector = F.col(vector_col)
    plain = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0)
    named = rows.select(F.col(id_col).alias("id"), F.when(plain, F.col(label_col)).cast("long").alias("label"), F.when(plain, vector.cast("array<double>")).alias("vector"))
    unique = named.where("label is not null").groupBy("label", "vector").agg(F.min("id").cast("long").alias("key"), F.count("*").alias("copies"))
    unique = checkpointed(unique.select("label", F.size("vector").alias("width"), "key", "copies", "vector"))

    cells = _centres(unique, block)
    placed = checkpointed(_place(unique, cells))
    _measure(placed, cells, radius_of(least), block)
    met = _meetings(placed, cells).groupBy("label", "width", "a", "b").applyInArrow(_compare(least), "key long, n long, other long")
    links = checkpointed(met.union(_taken_whole(placed, cells)))
    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    roots = components(links.select(F.col("key").alias("a"), F.col("other").alias("b")))

    repeated = unique.where("copies > 1").select("label", "vector", F.col("key").alias("first"), "copies")
    keyed = named.join(repeated, ["label", "vector"], "left").select("id", F.coalesce("first", "id").alias("key"), F.coalesce("copies", F.lit(1)).alias("copies"))
    joined = keyed.join(counts, "key", "left").join(roots, F.col("key") == F.col("node"), "left")
    component = F.coalesce("root", "key").cast(named.schema["id"].dataType)
    return joined.select(
        F.col("id").alias(id_col), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
