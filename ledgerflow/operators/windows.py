"""Event-time windows and ordered per-key computations.

Tumbling and sliding windows are Spark's ``window`` grouping keys: ``[start, end)``, aligned
to the epoch, empty windows absent.  Sessions and running totals use window functions over
a key, so the shuffle is on the key; the gap rule is applied with a running sum, never by
collecting a key's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codec import exact_parts, joined_parts
from ledgerflow.session import ensure_checkpoint_dir


def tumbling(ts: Column | str, size: str) -> Column:
    """Grouping key of the tumbling window holding ``ts``."""
    return F.window(ts, size)


def sliding(ts: Column | str, size: str, slide: str) -> Column:
    """Grouping key of the sliding windows holding ``ts`` (size / slide windows per row)."""
    return F.window(ts, size, slide)


def window_bounds(window_col: str = "window") -> list[Column]:
    """``start`` and ``end`` of a window struct, as UTC wall-clock TIMESTAMP_NTZ."""
    return [
        F.col(f"{window_col}.start").cast("timestamp_ntz").alias("start"),
        F.col(f"{window_col}.end").cast("timestamp_ntz").alias("end"),
    ]


def key_chunks(df: DataFrame, key: str, order: list[str], chunks: int | None = None) -> DataFrame:
    """Range-partition rows on ``(key, order…)`` and number the partitions (``_pid``).

    Sampling picks the range bounds, so a key holding a large share of the rows is split
    over several consecutive chunks instead of landing in one task.  Each key's rows occupy
    consecutive chunks, in order.  The chunked rows are checkpointed to the shared folder:
    later stages read them more than once, and a second sampling over differently ordered
    input could draw other bounds.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunked = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).withColumn(
        "_pid", F.spark_partition_id()
    )
    return chunked.checkpoint(eager=True)


def _on_chunk_and_key(left: DataFrame, right: DataFrame, key: str):
    return (left["_pid"] == right["_pid"]) & left[key].eqNullSafe(right[key])


def chunked_running_sums(
    chunked: DataFrame, key: str, order: list[str], values: dict[str, Column], ties: bool = False
) -> DataFrame:
    """Running sums per key in ``order`` over chunked rows (see ``key_chunks``), named as in ``values``.

    Each chunk sums its own rows; the sums of a key's earlier chunks are then added.  Only
    keys that continue from one chunk into the next need that carry, so the carried table has
    fewer rows than there are chunks and is broadcast.  Null while no value is non-null.
    With ``ties`` (one order column), rows with equal order values all include each other,
    so the result does not depend on how ties happen to be ordered.
    """
    w = Window.partitionBy("_pid", key).orderBy(*order)
    between = w.rangeBetween if ties else w.rowsBetween
    w = between(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.select("*", *[F.sum(v).over(w).alias(f"_local_{n}") for n, v in values.items()])
    totals = chunked.groupBy("_pid", key).agg(*[F.sum(v).alias(n) for n, v in values.items()])
    carry = totals.select(
        F.col("_pid").alias("_cpid"),
        F.col(key).alias("_ckey"),
        *[F.sum(n).over(earlier).alias(f"_before_{n}") for n in values],
        F.count(F.lit(1)).over(earlier).alias("_earlier"),
    ).where(F.col("_earlier") > 0)
    joined = local.join(
        F.broadcast(carry), (local["_pid"] == carry["_cpid"]) & local[key].eqNullSafe(carry["_ckey"]), "left"
    )
    sums = {n: F.coalesce(F.col(f"_local_{n}") + F.col(f"_before_{n}"), f"_local_{n}", f"_before_{n}") for n in values}
    return joined.select(*chunked.columns, *[total.alias(n) for n, total in sums.items()])


def previous_in_key(chunked: DataFrame, key: str, ts: str, out: str = "_prev") -> DataFrame:
    """The previous row's ``ts`` within the key, across chunk boundaries (null for a key's
    first row).  The last time of the preceding chunk is carried for keys that continue."""
    w = Window.partitionBy("_pid", key).orderBy(ts)
    local = chunked.withColumn("_lprev", F.lag(ts).over(w))
    bounds = chunked.groupBy("_pid", key).agg(F.max(ts).alias("_last"))
    before = Window.partitionBy(key).orderBy("_pid")
    carry = bounds.select(
        F.col("_pid").alias("_cpid"), F.col(key).alias("_ckey"), F.lag("_last").over(before).alias("_chunk_prev")
    ).where(F.col("_chunk_prev").isNotNull())
    joined = local.join(
        F.broadcast(carry), (local["_pid"] == carry["_cpid"]) & local[key].eqNullSafe(carry["_ckey"]), "left"
    )
    return joined.withColumn(out, F.coalesce("_lprev", "_chunk_prev")).drop("_lprev", "_cpid", "_ckey", "_chunk_prev")


def earlier_max(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Adds the largest ``value`` among the key's rows that come before a row in ``order``; null for the first.

    As with running sums, a busy key is worked on by several tasks, and each chunk gets the
    largest value of the key's earlier chunks.
    """
    chunked = key_chunks(df, key, [order])
    before = Window.partitionBy("_pid", key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    largest = chunked.groupBy("_pid", key).agg(F.max(value).alias("_largest"))
    carry = largest.select(F.col("_pid").alias("_cpid"), F.col(key).alias("_ckey"), F.max("_largest").over(earlier).alias("_before")).where("_before is not null")
    local = chunked.withColumn(out, F.max(value).over(before))
    joined = local.join(F.broadcast(carry), (local["_pid"] == carry["_cpid"]) & local[key].eqNullSafe(carry["_ckey"]), "left")
    return joined.withColumn(out, F.greatest(out, "_before")).select(*df.columns, out)


def _micros(c: Column | str) -> Column:
    return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, aggregates: list[Column]) -> DataFrame:
    """One row per session: ``key, session_start`` (first time), ``session_end`` (last time
    plus the gap) and the given aggregates.

    A row less than the gap after the previous row of its key joins that row's session;
    otherwise it starts a new one (Spark's ``session_window`` would also merge rows exactly
    one gap apart).  Rows at equal times always share a session.  Rows are split into
    range chunks, so a busy key is sessionised by
    several tasks; session numbers are carried across chunk boundaries.
    """
    chunked = previous_in_key(key_chunks(df, key, [ts]), key, ts)
    starts = F.when(
        F.col("_prev").isNull() | ((_micros(ts) - _micros("_prev")) >= F.lit(gap_seconds * 1_000_000)), 1
    ).otherwise(0)
    numbered = chunked_running_sums(chunked, key, [ts], {"session_id": starts}, ties=True)
    return numbered.groupBy(key, "session_id").agg(
        F.min(ts).alias("session_start"),
        (F.max(ts) + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        *aggregates,
    ).drop("session_id")


def silences(df: DataFrame, key: str, ts: str, min_seconds: int) -> DataFrame:
    """Neighbouring distinct times of a key more than ``min_seconds`` apart:
    ``key, gap_start, gap_end`` and the gap in whole minutes."""
    times = df.select(key, ts).distinct()
    chunked = previous_in_key(key_chunks(times, key, [ts]), key, ts)
    diff = _micros(ts) - _micros("_prev")
    return chunked.where(F.col("_prev").isNotNull() & (diff > F.lit(min_seconds * 1_000_000))).select(
        key,
        F.col("_prev").alias("gap_start"),
        F.col(ts).alias("gap_end"),
        F.floor(diff / 60_000_000).cast("bigint").alias("gap_minutes"),
    )


def changes_in_number(intervals: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """How many intervals, each without its ``end``, hold a moment: one row ``at`` each moment at which
    this number, ``out``, changes.  The last row has 0."""
    ends = intervals.select(F.inline(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("more")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("more")))))
    steps = ends.groupBy("at").agg(F.sum("more").alias("more")).where("more != 0").withColumn("all", F.lit(0))
    return chunked_running_sums(key_chunks(steps, "all", ["at"]), "all", ["at"], {out: F.col("more")}).select("at", out)


def running_sum(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Running sum of the doubles ``value`` per key in ``order``, exact as in ``exact_sum``; null
    while no value is non-null.  A busy key is summed by several tasks (see ``key_chunks``)."""
    parts = {f"_{name}": part for name, part in exact_parts(value).items()}
    summed = chunked_running_sums(key_chunks(df, key, order), key, order, parts)
    return summed.withColumn(out, joined_parts(*map(F.col, parts))).drop("_pid", *parts)
