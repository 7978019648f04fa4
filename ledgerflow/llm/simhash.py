"""Near-duplicate documents by SimHash, with a search that misses no pair within its radius.

A document's fingerprint has the majority of each bit over the hashes of its shingles.
Fingerprints within ``radius`` bits of each other are linked, and links are followed.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.rows import columns_of, per_text
from ledgerflow.session import checkpointed

BITS = 64
SEED = 42
#: Fingerprints that one task compares with each other; fuller buckets are split first.
BUCKET = 10_000

_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned number; 0 if it has no word.

    Words are parted by ASCII white space, and A to Z count as lowercase.  Fewer words than a
    shingle needs make one shingle together.
    """
    words = text.translate(_TO_LOWER).split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    codes = np.array([xxhash.xxh64_intdigest(gram, SEED) for gram in grams], "<u8")
    ones = np.zeros(BITS, "i8")
    for start in range(0, len(codes), 65_536):
        bits = np.unpackbits(codes[start : start + 65_536].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype="i4")
    return int(np.packbits(2 * ones > len(codes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Masks such that any ``radius`` bits all lie outside at least one of them.

    Each bit gets a vector of ``radius + 1`` binary digits, and each non-zero vector v a mask
    of the bits whose vectors have an even product with v.  Any ``radius`` vectors leave some v
    that is even with all of them, so two fingerprints that differ in these bits agree under
    the *complement* taken here: a mask keeps the bits with an odd product.  Each further level
    deals the vectors out anew, so a bit that one mask leaves out is kept by about half of the
    next level's, and no fingerprints stay together that differ in whatever bits.
    """
    size = 2 ** (radius + 1)
    vectors = [bit % size for bit in range(BITS)]
    if level:
        random.Random(level).shuffle(vectors)
    return [sum(1 << bit for bit, w in enumerate(vectors) if (v & w).bit_count() % 2) for v in range(1, size)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _stars(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """For each connected group among these fingerprints, its first one with each of the others."""
    left = np.unique(prints)
    while len(left):
        centre, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view("u8")) <= radius
            for other in left[near]:
                reached.append(other)
                yield int(centre), int(other)
            left = left[~near]


def links(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct 64-bit integers in the column ``print``.  Fingerprints that agree
    under a covering mask share a bucket.  A bucket with more than ``bucket`` members is split
    by further masks, again with no pair lost, until each is small enough for one task.  Not
    every close pair is returned, but each is connected by what is.
    """
    found, level = None, 0
    rest = prints.select("print", F.lit(0).cast("long").alias("key"))
    while True:
        masks = F.array(*(F.lit(_signed(mask)) for mask in covering_masks(radius, level)))
        placed = rest.select("print", F.posexplode(masks).alias("n", "mask"), "key")
        key = F.xxhash64("key", "n", F.expr("print & mask"))
        placed = placed.select("print", key.alias("key"))
        sizes = placed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        shared = checkpointed(placed.join(sizes, "key"))
        lists = shared.where(F.col("size") <= bucket).groupBy("key").agg(F.collect_list("print").alias("prints"))

        def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for prints in batch.column(0):
                    pairs = list(_stars(prints.values.to_numpy(), radius))
                    if pairs:
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["a", "b"])

        linked = lists.select("prints").mapInArrow(edges, "a long, b long")
        found = linked if found is None else found.union(linked)
        rest, level = shared.where(F.col("size") > bucket).select("print", "key"), level + 1
        if rest.isEmpty():
            return found.distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text", bucket: int = BUCKET
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    The fingerprint is in hex.  The component id is the smallest id among all documents that
    can be reached over links of at most ``radius`` differing bits.  Null texts and texts
    without words have fingerprint zero, and are linked like any other.  Rows may share an id.
    A component whose ids are all null has a null id.
    """

    def make() -> Callable[[bytes], tuple]:
        return lambda text: (_signed(fingerprint(text, shingle)),)

    marked = checkpointed(per_text(docs, make, "print long", id_col, text_col).toDF("id", "print"))
    lowest = marked.groupBy("print").agg(F.min("id").alias("low"))
    roots = components(links(lowest.select("print"), radius, bucket))
    rooted = lowest.join(roots, F.col("print") == F.col("node"), "left").select("print", "low", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    by_print = rooted.join(named, "root").select("print", "component_id")
    return marked.join(by_print, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    A hash of the text decides between rows that share this id.
    """
    code = F.xxhash64(F.col(text_col))
    keyed = docs.select(F.struct(F.col(id_col).alias("own_id"), code.alias("own_code")).alias("key"), F.col(text_col).alias("text"))
    grouped = near_duplicates(keyed, shingle, radius, "key", "text")
    first = checkpointed(grouped.where("key = component_id").groupBy("key.own_id", "key.own_code").agg(F.count("*").alias("n")))
    others = F.struct(*columns_of(docs)).alias("doc")
    kept = docs.select(others, F.col(id_col).alias("id"), code.alias("code")).join(
        first, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("code") == F.col("own_code")), "left_semi"
    )
    if not first.where("n > 1").isEmpty():  # rows that agree in id and text
        kept = kept.dropDuplicates(["id", "code"])
    return kept.select("doc.*")
