"""Jobs over landed invoice files: validate, report, find repeats, and publish.

``invoice_files`` holds one row per landed file (``file_name``, ``received_at``, ``body``).
Only valid files are published; each object becomes one message keyed by customer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import json_encode, utc_date
from ledgerflow.plans.customer_totals import InvoiceFlow
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.json_files import invoice_objects, parse_invoice_files
from ledgerflow.sources.topics import decode_envelope, publish, read_archive

TEXT_FIELDS = ("invoice_id", "customer_id", "invoice_date", "due_date")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "invoice_files"))


def invoice_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, invoice count and incomplete objects per file; invalid files are set aside in
    a rejected table so that nothing of theirs is published."""
    checked = parse_invoice_files(_files(spark, tables_dir))
    folder = run_dir(spark, "invoice-file-validation")
    checked.select("file_name", "received_at", "status", "invoices", "incomplete").write.mode("overwrite").parquet(
        folder + "/checked"
    )
    result = spark.read.parquet(folder + "/checked")
    result.where(F.col("status") == "invalid").select("file_name", "received_at").write.mode("overwrite").parquet(
        folder + "/rejected"
    )
    return result.select("file_name", "status", "invoices", "incomplete")


def invoice_files_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = parse_invoice_files(_files(spark, tables_dir))
    valid = F.col("status") == "valid"
    return checked.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(valid, 1)).alias("valid_files"),
        F.coalesce(F.sum(F.when(valid, F.col("invoices"))), F.lit(0)).cast("bigint").alias("invoices"),
    )


def invoice_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    objects = invoice_objects(parse_invoice_files(_files(spark, tables_dir)), ["file_name", "received_at"])
    objects = objects.where(F.col("invoice_id").isNotNull())
    return (
        objects.groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("file_name").alias("files"),
            F.min(F.struct("received_at", "file_name")).alias("_first"),
        )
        .where(F.col("occurrences") >= 2)
        .select("invoice_id", "occurrences", "files", F.col("_first.file_name").alias("first_file"))
    )


def invoice_messages(files: DataFrame) -> DataFrame:
    """``(key, value)`` messages for the objects of the valid files: absent or null text
    fields are sent as "", an absent or null amount as 0; the key is the customer id."""
    objects = invoice_objects(parse_invoice_files(files))
    fields = {f: F.coalesce(F.col(f), F.lit("")) for f in TEXT_FIELDS}
    fields["amount"] = F.coalesce(F.col("amount"), F.lit(0.0))
    ordered = {f: fields[f] for f in ("invoice_id", "customer_id", "amount", "invoice_date", "due_date")}
    return objects.select(ordered["customer_id"].alias("key"), json_encode(ordered).alias("value"))


def decoded_messages(spark: SparkSession, topic: str) -> DataFrame:
    """The messages of a folder topic decoded into key and the five invoice fields."""
    d = decode_envelope(read_archive(spark, topic, "invoices")).distinct()
    fields = ("invoice_id", "customer_id", "amount", "invoice_date", "due_date")
    return d.select("key", *[f"value.{f}" for f in fields])


def invoice_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per invoice of the valid files to topic ``invoices``, keyed by
    customer id, list the rejected files, and return the published messages decoded."""
    files = _files(spark, tables_dir)
    folder = run_dir(spark, "invoice-publish")
    parse_invoice_files(files).where(F.col("status") == "invalid").select("file_name").write.mode("overwrite").parquet(
        folder + "/rejected"
    )
    publish(invoice_messages(files), folder + "/topic", "invoices")
    return decoded_messages(spark, folder + "/topic")


def invoice_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the valid files to an empty topic, ingest it to bronze and keep customer
    totals in gold by upsert."""
    flow = InvoiceFlow(spark, run_dir(spark, "invoice-end-to-end"))
    publish(invoice_messages(_files(spark, tables_dir)), flow.topic, "invoices")
    flow.ingest()
    flow.upsert_gold()
    return flow.gold()
