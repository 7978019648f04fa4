"""What a customer's all-time total was on any past day, and what it was when a new invoice came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.codec import exact_parts, joined_parts, utc_date
from ledgerflow.plans.invoice_topic import decoded_amounts
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.topics import decode_envelope, read_topic_stream, restore_archive
from ledgerflow.streaming.sinks import for_each_batch

TOPIC = "invoices"
ENRICHED_SCHEMA = "partition int, offset bigint, customer_id string, amount double, known boolean, prior_total double"


def total_periods(invoices: DataFrame) -> DataFrame:
    """Dated periods in which a customer's total stayed the same.

    ``invoices`` has ``customer_id``, ``day`` and ``amount``; rows without a customer are left
    out.  A period begins on a customer's first day, and on each later one whose total differs
    from the day before.  ``valid_to`` is null for the period still open.  Amounts are added up
    by day first, so the ordered part sees one row for each day of a customer, however many
    invoices there are.
    """
    parts = exact_parts("amount")
    sums = [F.sum(part).alias(name) for name, part in parts.items()]
    daily = invoices.where("customer_id is not null").groupBy("customer_id", "day").agg(*sums)
    by_day = Window.partitionBy("customer_id").orderBy("day")
    running = daily.select("customer_id", "day", *(F.sum(name).over(by_day).alias(name) for name in parts))

    # The same total can be split differently, so all but a fraction below one is moved to the whole part.
    fraction = F.coalesce("fraction", F.lit(0))
    exact = F.struct((F.col("whole") + F.floor(fraction)).alias("whole"), (fraction - F.floor(fraction)).alias("fraction"), "rest")
    marked = running.withColumn("exact", exact).withColumn("before", F.lag("exact").over(by_day))
    changed = marked.where(F.col("before").isNull() | ~F.col("exact").eqNullSafe(F.col("before")))
    return changed.select(
        "customer_id",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
        joined_parts(*(F.col(name) for name in parts)).alias("total_amount"),
    )


def customer_totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every customer's all-time total, written as a table."""
    invoices = decoded_amounts(spark, tables_dir).withColumn("day", utc_date("timestamp"))
    path = run_dir(spark, "totals-history") + "/history"
    total_periods(invoices).write.parquet(path)
    return spark.read.parquet(path)


def with_prior_total(invoices: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds ``known``, whether ``totals`` has the exact ``customer_id``, and ``prior_total``.

    No row is lost or repeated: of several totals of one customer the largest counts.
    """
    prior = totals.where("customer_id is not null").groupBy("customer_id").agg(F.max("total_amount").alias("prior_total"))
    joined = invoices.join(prior.withColumn("found", F.lit(True)), "customer_id", "left")
    return joined.withColumn("known", F.coalesce("found", F.lit(False))).drop("found")


def enrich_stream(records: DataFrame, totals: DataFrame, table: str, checkpoint: str, name: str) -> None:
    """Appends each arriving invoice with its customer's total in ``totals`` to the table at ``table``.

    Each micro-batch is joined as a batch of its own, so that Spark can spread a customer with
    very many records over several tasks.  A replayed one replaces what it wrote.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        invoices = batch.select("partition", "offset", "value.customer_id", "value.amount")
        with_prior_total(invoices, totals).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    for_each_batch(decode_envelope(records), append, checkpoint, name, "append")


def invoice_prior_total_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice record, as it streams in, with the total its customer already has."""
    use_utc(spark)
    folder = run_dir(spark, "prior-total")
    restore_archive(spark.read.parquet(table_path(tables_dir, "invoice_records")), TOPIC, f"{folder}/topic")
    table = f"{folder}/enriched"
    spark.createDataFrame([], ENRICHED_SCHEMA).write.parquet(f"{table}/batch=-1")
    totals = spark.read.parquet(table_path(tables_dir, "customer_totals"))
    enrich_stream(read_topic_stream(spark, f"{folder}/topic", TOPIC), totals, table, f"{folder}/checkpoint", folder.rsplit("/", 1)[1])
    columns = [column.split()[0] for column in ENRICHED_SCHEMA.split(", ")]
    return spark.read.schema(f"{ENRICHED_SCHEMA}, batch int").parquet(table).select(*columns)
