"""Invoice streaming flows: topic → bronze table → gold customer totals.

``InvoiceFlow`` owns one topic folder, one bronze table and one gold table, each query with
its own name and checkpoint:

* ``ingest``         topic from its earliest record → decoded bronze rows, appended;
* ``replace_gold``   bronze → all-time total per customer, gold replaced whole per batch;
* ``upsert_gold``    bronze → changed customers per batch, merged into a bucketed gold;
* ``change_log``     bronze → customers whose totals a batch changed, appended to an audit log.

Every run processes what is available and stops (``availableNow``), so a later run resumes
from the checkpoint: nothing is lost or landed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.aggregates import keyed_total
from ledgerflow.operators.merge import merge_rows
from ledgerflow.schemas import BRONZE_SCHEMA, GOLD_TOTALS_SCHEMA
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.tables import read_snapshot, read_table_stream
from ledgerflow.sources.topics import decode_envelope, publish, read_topic_stream, restore_archive
from ledgerflow.streaming.sinks import BucketedUpsert, ReplaceTable, append_to, for_each_batch
from ledgerflow.streaming.storage import delete_owned, is_written

TOPIC = "invoices"


class InvoiceFlow:
    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.topic = f"{self.folder}/topic"
        self.bronze = f"{self.folder}/bronze"
        self.gold_path = f"{self.folder}/gold"
        self.gold_table = f"gold_totals_{uuid.uuid4().hex[:10]}"
        self.log_path = f"{self.folder}/change_log"
        self.upsert = BucketedUpsert(self.gold_path, "customer_id", GOLD_TOTALS_SCHEMA, buckets)
        self._gold_mode: str | None = None
        # Query names stay the same across restarts of this flow and differ between flows.
        self._suffix = uuid.uuid4().hex[:8]

    def name(self, query: str) -> str:
        return f"{query}-{self._suffix}"

    def checkpoint(self, query: str) -> str:
        return f"{self.folder}/checkpoints/{query}"

    def ingest(self) -> None:
        """Land every topic record not yet landed in bronze."""
        records = read_topic_stream(self.spark, self.topic, TOPIC)
        bronze = decode_envelope(records).select("key", "value", "topic", "timestamp")
        append_to(bronze, self.bronze, self.checkpoint("bronze"), self.name("invoice-bronze"))

    def bronze_rows(self) -> DataFrame:
        return self.spark.read.schema(BRONZE_SCHEMA).parquet(self.bronze)

    def _totals_stream(self) -> DataFrame:
        bronze = read_table_stream(self.spark, self.bronze, BRONZE_SCHEMA)
        flat = bronze.select(F.col("value.customer_id").alias("customer_id"), F.col("value.amount").alias("amount"))
        return keyed_total(flat, ["customer_id"], "amount")

    def replace_gold(self) -> None:
        """Complete output: gold is the whole aggregate after each micro-batch."""
        self._gold_mode = "replace"
        sink = ReplaceTable(self.gold_table, f"{self.gold_path}/snapshots")
        sink.create_if_absent(self.spark, GOLD_TOTALS_SCHEMA)
        name = self.name("customer-totals-replace")
        for_each_batch(self._totals_stream(), sink, self.checkpoint("gold"), name, "complete")

    def upsert_gold(self) -> None:
        """Update output: the changed customers of each micro-batch are merged into gold."""
        self._gold_mode = "upsert"
        self.upsert.create_if_absent(self.spark)
        name = self.name("customer-totals-upsert")
        for_each_batch(self._totals_stream(), self.upsert, self.checkpoint("gold"), name, "update")

    def change_log(self) -> None:
        """The customers whose totals each micro-batch changed, appended to an audit log.

        Update output also has customers who got only null amounts; those are told apart by the
        last totals, which are kept in gold.  A batch is logged before gold changes, so a
        replayed one finds its part of the log written and leaves it.
        """
        self._gold_mode = "upsert"
        self.upsert.create_if_absent(self.spark)
        path = self.log_path
        self.spark.createDataFrame([], GOLD_TOTALS_SCHEMA).write.mode("overwrite").parquet(f"{path}/batch_id=-1")

        def log_batch(batch: DataFrame, batch_id: int) -> None:
            part = f"{path}/batch_id={batch_id}"
            if not is_written(self.spark, part):
                last = self.upsert.read(self.spark).select(F.col("customer_id").alias("known_id"), F.col("total_amount").alias("last_amount"), F.lit(True).alias("known"))
                compared = batch.join(last, F.col("customer_id").eqNullSafe(F.col("known_id")), "left")
                changed = compared.where(F.col("known").isNull() | ~F.col("total_amount").eqNullSafe(F.col("last_amount")))
                changed.select("customer_id", "total_amount").write.mode("overwrite").parquet(part)
            self.upsert(self.spark.read.schema(GOLD_TOTALS_SCHEMA).parquet(part), batch_id)

        name = self.name("customer-totals-log")
        for_each_batch(self._totals_stream(), log_batch, self.checkpoint("change-log"), name, "update")

    def reset_gold(self) -> None:
        """Drop the gold table and its checkpoint together; the next run recomputes from the
        earliest bronze row."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.gold_table}")
        delete_owned(self.spark, self.checkpoint("gold"))
        delete_owned(self.spark, self.gold_path)

    def gold(self) -> DataFrame:
        if self._gold_mode == "replace":
            return read_snapshot(self.spark, self.gold_table)
        return self.upsert.read(self.spark).select("customer_id", "total_amount")


def restore_in_loads(records: DataFrame, folder: str, loads: int) -> list[DataFrame]:
    """Split an archived topic into ``loads`` consecutive offset ranges (approximate
    quantiles of the offset), to be appended one after another."""
    if loads <= 1:
        return [records]
    qs = [i / loads for i in range(1, loads)]
    cuts = records.agg(F.percentile_approx("offset", qs, 10000)).first()[0]
    if cuts is None:  # no records
        return [records]
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("offset") > lo)
        if hi is not None:
            cond = cond & (F.col("offset") <= hi)
        parts.append(records.where(cond))
    return parts


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "invoice_records"))


def _flow_over_archive(spark: SparkSession, tables_dir: str, job: str, loads: int, gold: str | None) -> InvoiceFlow:
    flow = InvoiceFlow(spark, run_dir(spark, job))
    for part in restore_in_loads(_archive(spark, tables_dir), flow.folder, loads):
        restore_archive(part, TOPIC, flow.topic)
        flow.ingest()
        if gold == "replace":
            flow.replace_gold()
        elif gold == "upsert":
            flow.upsert_gold()
        elif gold == "log":
            flow.change_log()
    return flow


def invoice_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the invoices topic from its earliest record into the bronze table."""
    return _flow_over_archive(spark, tables_dir, "invoice-bronze", 1, None).bronze_rows()


def invoice_ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest part of the topic, stop, let the rest arrive, and resume from the checkpoint."""
    return _flow_over_archive(spark, tables_dir, "invoice-resume", 2, None).bronze_rows()


def customer_totals_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold totals replaced whole each micro-batch, over three loads of the topic."""
    return _flow_over_archive(spark, tables_dir, "totals-replace", 3, "replace").gold()


def customer_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold totals kept by merging changed customers, over three loads of the topic."""
    return _flow_over_archive(spark, tables_dir, "totals-upsert", 3, "upsert").gold()


def customer_totals_reset_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill gold, drop it with its checkpoint, and recompute from the whole bronze table."""
    flow = _flow_over_archive(spark, tables_dir, "totals-reset", 2, "replace")
    flow.reset_gold()
    flow.replace_gold()
    return flow.gold()


def customer_totals_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log of update-mode output: per micro-batch, the customers whose totals changed
    and their new totals (``batch_id, customer_id, total_amount``)."""
    flow = _flow_over_archive(spark, tables_dir, "totals-log", 3, "log")
    log = spark.read.schema(f"{GOLD_TOTALS_SCHEMA}, batch_id bigint").parquet(flow.log_path)
    return log.select(F.col("batch_id").cast("bigint").alias("batch_id"), "customer_id", "total_amount")


def merge_totals(spark: SparkSession, source: DataFrame, table: str, folder: str) -> None:
    """Merges totals into the catalog table ``table``: matched customers take the new total, new ones
    are added, others stay.  The merged rows are written under ``folder``, and then take the table's place."""
    merged = merge_rows(read_snapshot(spark, table).select("customer_id", "total_amount"), source, ["customer_id"])
    ReplaceTable(table, folder)(merged, 0)


def customer_totals_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing gold table after freshly computed totals were merged into it.

    The table's files are input and stay as they are: a new table over them is the target.
    """
    from ledgerflow.plans.invoice_topic import customer_totals

    use_utc(spark)
    folder = run_dir(spark, "totals-merge")
    table = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE TABLE {table} ({GOLD_TOTALS_SCHEMA}) USING parquet LOCATION '{table_path(tables_dir, 'customer_totals')}'")
    merge_totals(spark, customer_totals(spark, tables_dir), table, folder)
    return read_snapshot(spark, table)


def totals_over_published(spark: SparkSession, invoices: DataFrame, loads: int = 2) -> DataFrame:
    """Publish invoices (``invoice_id, customer_id, amount, invoice_date, due_date``) keyed by
    customer in ``loads`` consecutive inserts ordered by invoice date, ingest each into
    bronze and merge changed totals into gold."""
    from ledgerflow.functions.codec import json_encode

    flow = InvoiceFlow(spark, run_dir(spark, "totals-published"))
    fields = {f: F.col(f) for f in ("invoice_id", "customer_id", "amount", "invoice_date", "due_date")}
    messages = invoices.select(F.col("customer_id").alias("key"), json_encode(fields).alias("value"), "invoice_date")
    cut = invoices.agg(F.percentile_approx(F.unix_date(F.to_date("invoice_date")), 0.5)).first()[0]
    day = F.unix_date(F.to_date("invoice_date"))
    if cut is not None and loads > 1:
        parts = [messages.where(day <= cut), messages.where(~(day <= cut) | day.isNull())]
    else:
        parts = [messages]
    for part in parts:
        publish(part.select("key", "value"), flow.topic, TOPIC)
        flow.ingest()
        flow.upsert_gold()
    return flow.gold()


def encode_and_decode(spark: SparkSession, invoices: DataFrame) -> DataFrame:
    """Publish invoices as keyed JSON messages and decode them back as ingest does."""
    from ledgerflow.functions.codec import json_encode
    from ledgerflow.plans.invoice_files import decoded_messages

    use_utc(spark)
    topic = run_dir(spark, "invoice-codec") + "/topic"
    fields = {f: F.col(f) for f in ("invoice_id", "customer_id", "amount", "invoice_date", "due_date")}
    publish(invoices.select(F.col("customer_id").alias("key"), json_encode(fields).alias("value")), topic, TOPIC)
    return decoded_messages(spark, topic)
