"""Windows over a stream whose watermark moves with each load, while micro-batches take many loads.

A row counts for a window only while the window ends after the watermark in force for the row's
load: the largest event time of all earlier loads, minus the delay.  Spark moves its own
watermark once a micro-batch, which would force one load into each.  Here every batch stores the
largest event time of its loads, from which later batches derive the watermark, and what it adds
to each window.  A replayed batch replaces both, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.watermark import counts_for_window, watermarks
from ledgerflow.streaming.sinks import BucketedUpsert, for_each_batch


@dataclass
class LateWindows:
    """A summary of windows that a stream of loads keeps under ``folder``.

    ``decode`` turns the stream's rows into rows with ``time``, the event time, and ``load_id``.
    ``window`` are the arguments of Spark's ``window`` after the time.  ``add`` are the aggregates
    that one batch stores for a window, and ``total`` those that join the ones of several batches.
    """

    folder: str
    decode: Callable[[DataFrame], DataFrame]
    time: str
    delay: str
    window: tuple[str, ...]
    add: list[Column]
    total: list[Column]

    def _store(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """All that batches up to this one stored under a name, this one's being ``rows``."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")
        return self._stored(rows.sparkSession, name, batch_id)

    def _stored(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}").where(F.col("batch") <= batch_id)

    def _count(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The newest event time of every load so far, and what all batches added to their windows."""
        rows = self.decode(batch).where(F.col(self.time).isNotNull()).persist()
        try:
            newest = self._store(rows.groupBy("load_id").agg(F.max(self.time).alias("newest")), "loads", batch_id)
            marked = rows.join(watermarks(newest, "load_id", "newest", self.delay), "load_id")
            counted = marked.withColumn("w", F.window(self.time, *self.window)).where(counts_for_window("w.end", "watermark"))
            added = counted.groupBy("w").agg(*self.add).select("w.start", "w.end", "*").drop("w")
            return newest, self._store(added, "added", batch_id)
        finally:
            rows.unpersist()

    def _totals(self, added: DataFrame) -> DataFrame:
        return added.groupBy("start", "end").agg(*self.total)

    def update(self, stream: DataFrame, table: BucketedUpsert, name: str) -> None:
        """Processes what has arrived; each batch replaces the rows of the windows that it changed."""

        def write(batch: DataFrame, batch_id: int) -> None:
            _, added = self._count(batch, batch_id)
            changed = added.where(F.col("batch") == batch_id).select("start")
            table(self._totals(added.join(changed, "start", "left_semi")), batch_id)

        for_each_batch(stream, write, f"{self.folder}/checkpoint", name, "append")

    def append(self, stream: DataFrame, path: str, name: str) -> None:
        """Processes what has arrived; each batch writes the windows that it closed, which no later row changes."""

        def write(batch: DataFrame, batch_id: int) -> None:
            newest, added = self._count(batch, batch_id)
            limits = [F.max("newest"), F.max(F.when(F.col("batch") < batch_id, F.col("newest")))]
            now, before = newest.agg(*(limit - F.expr(f"INTERVAL {self.delay}") for limit in limits)).first()
            closed = added.where(F.col("end") <= F.lit(now))
            if before is not None:
                closed = closed.where(F.col("end") > F.lit(before))
            self._totals(closed).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

        for_each_batch(stream, write, f"{self.folder}/checkpoint", name, "append")


def arrive_in_order(messages: DataFrame, topic: str, loads_at_once: int, caught_up: Callable[[], None]) -> None:
    """Appends the loads to a topic table in order, so many at a time, and lets the stream catch up after each time."""
    loads = [row[0] for row in messages.select("load_id").distinct().orderBy("load_id").collect()]
    for start in range(0, max(1, len(loads)), loads_at_once):
        some = loads[start : start + loads_at_once]
        arriving = messages.where(F.col("load_id").between(some[0], some[-1])) if some else messages
        arriving.write.mode("append").parquet(topic)
        caught_up()
