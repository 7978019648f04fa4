"""Dealing documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

#: Bytes of text in a shard at most, unless one document is larger.
SHARD_BYTES = 256 * 1024 * 1024
#: Bits of a document's address: 64 from its key, then 64 from its key and text.
BITS = 128


def _bits(number: Column) -> Column:
    return F.lpad(F.conv(F.hex(number), 16, 2), 64, "0")


def assign(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_bytes``, ``shard``, ``shard_bytes`` and ``shard_docs``.

    A shard's name is the bit prefix of the addresses in it.  The directory starts with as many
    bits as the total size needs.  Only the shards that are too large are split, on their next
    bit, until each fits ``max_bytes``.  A document that alone is larger has its own shard.
    Rows that agree in id and text have one address; if they are too many for a shard, numbered
    pages follow the prefix.  Null texts have no bytes; null ids are hashed like any value.
    """
    text = F.col(text_col).cast("string")
    key, whole = F.xxhash64(F.col(id_col)), F.xxhash64(F.lit(1), F.col(id_col), text)
    rows = docs.select(F.col(id_col).alias("id"), F.concat(_bits(key), _bits(whole)).alias("address"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    rows = checkpointed(rows.groupBy("id", "address", "n_bytes").agg(F.count("*").alias("copies")))
    total = rows.agg(F.sum(F.col("n_bytes") * F.col("copies"))).first()[0] or 0
    depth = max(0, (total // max_bytes).bit_length() - 1)
    left, done = rows, None
    while True:
        placed = left.withColumn("shard", F.substring("address", 1, depth))
        sizes = placed.groupBy("shard").agg(
            F.sum(F.col("n_bytes") * F.col("copies")).alias("shard_bytes"),
            F.sum("copies").alias("shard_docs"),
            (F.min("address") == F.max("address")).alias("one_address"),
        )
        fits = (F.col("shard_bytes") <= max_bytes) | F.col("one_address") | F.lit(depth == BITS)
        sized = checkpointed(placed.join(sizes.withColumn("fits", fits), "shard"))
        ready = sized.where("fits")
        done = ready if done is None else done.union(ready)
        left = sized.where("not fits").select(rows.columns)
        if left.isEmpty():
            break
        depth += 1
    per_page = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1))))
    one_by_one = done.withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    paged = (F.col("shard_bytes") > max_bytes) & (F.col("shard_docs") > 1)
    page = F.floor(F.col("number") / per_page)
    on_page = F.least(per_page, F.col("shard_docs") - page * per_page)
    return one_by_one.select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.when(paged, F.concat_ws("-", "shard", page.cast("string"))).otherwise(F.col("shard")).alias("shard"),
        F.when(paged, on_page * F.col("n_bytes")).otherwise(F.col("shard_bytes")).cast("long").alias("shard_bytes"),
        F.when(paged, on_page).otherwise(F.col("shard_docs")).cast("long").alias("shard_docs"),
    )
