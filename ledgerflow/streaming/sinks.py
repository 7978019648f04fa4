"""Streaming sinks for Parquet tables.

* ``append_to``      append each micro-batch to a table folder (the file sink; exactly once).
* ``ReplaceTable``   complete output: each micro-batch's whole result becomes a new snapshot
                     folder and the catalog table is pointed at it, so readers never see a
                     half-written table.
* ``BucketedUpsert`` update output: each micro-batch's changed rows are merged into a table
                     hash-partitioned on the key; only the touched buckets are written anew.
On a Delta-enabled cluster the same jobs can use ``toTable`` and ``MERGE INTO`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.merge import merge_rows
from ledgerflow.streaming.storage import delete_owned, finished_parts, mark_finished


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Append every micro-batch of ``df`` to the Parquet table at ``path`` until caught up."""
    query = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    return run_until_caught_up(query)


def for_each_batch(
    df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str
) -> StreamingQuery:
    """Hand each micro-batch's output (``complete`` or ``update`` mode) to ``fn`` until caught up."""
    query = (
        df.writeStream.outputMode(mode)
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )
    return run_until_caught_up(query)


class ReplaceTable:
    """Complete-mode sink: the table is replaced whole by each micro-batch's result.

    The result of batch ``n`` is written to ``{root}/v{n}`` and the catalog table is then set
    to that location.  A replayed batch rewrites the same folder, so replays are harmless.
    """

    def __init__(self, table: str, root: str, keep: int = 2):
        self.table = table
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[str] = []

    def create_if_absent(self, spark: SparkSession, schema: str) -> None:
        """An empty table, for the time until the first batch; a stream without input has none."""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({schema}) USING parquet LOCATION '{self.root}/none'")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        location = f"{self.root}/v{epoch_id:012d}"
        batch.write.mode("overwrite").parquet(location)
        if spark.catalog.tableExists(self.table):
            spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(self.table)
        else:
            spark.sql(f"CREATE TABLE {self.table} USING parquet LOCATION '{location}'")
        if location not in self._written:
            self._written.append(location)
        while len(self._written) > self.keep:
            delete_owned(spark, self._written.pop(0))


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable hash bucket of a key; null keys share one bucket."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Plans batch work adaptively.  Streams turn that off in their session, and with it the rebalancing of rows."""
    setting = "spark.sql.adaptive.enabled"
    old = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, old)


class BucketedUpsert:
    """Update-mode sink: merge each micro-batch into a keyed Parquet table.

    The table is parted by ``bucket = pmod(xxhash64(key), buckets)``, fixed when it is created.
    For a batch, the buckets it touches are read, rows whose key matches a batch row (null-safe)
    are replaced by it, and new keys are added.  The merged buckets are written once, as a new
    version ``v=N`` beside the old ones; each bucket's newest finished version counts.  A batch
    thus takes effect whole or not at all, and a replayed one leaves the table unchanged.  The
    batch must hold one row per key.

    With ``table`` the rows can also be read as the catalog table of that name.  Versions that
    this sink wrote and then replaced twice are removed.
    """

    def __init__(self, path: str, key: str, schema: str, buckets: int = 16, table: str | None = None):
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.buckets = buckets
        self.table = table
        self._replaced: list[list[str]] = []
        self._own: set[str] = set()
        self._registered: set[int] = set()

    def create_if_absent(self, spark: SparkSession) -> None:
        if not finished_parts(spark, self.path):
            spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.path}/v=0/bucket=0")
            mark_finished(spark, f"{self.path}/v=0")
        if self.table:
            columns = f"{self.schema}, bucket int"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet PARTITIONED BY (bucket) LOCATION '{self.path}'")
            self._registered = {int(row[0].split("=")[1]) for row in spark.sql(f"SHOW PARTITIONS {self.table}").collect()}
            self._point_table_at(spark, self._current(spark))

    def _current(self, spark: SparkSession) -> dict[int, str]:
        """The folder that holds each bucket now."""
        newest: dict[int, tuple[int, str]] = {}
        for version, bucket, folder in finished_parts(spark, self.path):
            newest[bucket] = max(newest.get(bucket, (-1, "")), (version, folder))
        return {bucket: folder for bucket, (_, folder) in newest.items()}

    def _point_table_at(self, spark: SparkSession, folders: dict[int, str]) -> None:
        new = [f"PARTITION (bucket={b}) LOCATION '{folder}'" for b, folder in folders.items() if b not in self._registered]
        if new:
            spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(new)}")
        for bucket in self._registered & folders.keys():
            spark.sql(f"ALTER TABLE {self.table} PARTITION (bucket={bucket}) SET LOCATION '{folders[bucket]}'")
        self._registered |= folders.keys()

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, list(self._current(spark).values()))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        src = batch.persist()
        try:
            bucket = bucket_of(F.col(self.key), self.buckets)
            # At most ``buckets`` small integers reach the driver.
            touched = [r[0] for r in src.select(bucket).distinct().collect()]
            if not touched:
                return
            parts = finished_parts(spark, self.path)
            before = {b: folder for b, folder in self._current(spark).items() if b in touched}
            version = f"{self.path}/v={1 + max((v for v, _, _ in parts), default=0)}"
            merged = merge_rows(self._read(spark, list(before.values())), src, [self.key]).withColumn("bucket", bucket)
            # Large buckets are written by several tasks, and small ones together.
            with adaptive(spark):
                merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(version)
        finally:
            src.unpersist()
        now = {b: f"{version}/bucket={b}" for b in touched}
        if self.table:
            self._point_table_at(spark, now)
        self._own.add(version.rsplit("/", 1)[1])
        self._replaced.append([folder for folder in before.values() if folder.rsplit("/", 2)[1] in self._own])
        if len(self._replaced) > 1:  # those of the last batch may still be read
            for folder in self._replaced.pop(0):
                delete_owned(spark, folder)
