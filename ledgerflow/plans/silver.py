"""One clean table of current invoices from landed files and the topic, and redriving dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import NUMBER_LAYOUT, OBJECT_START, bytes_to_text, decode_json, parse_single_json, parse_strict_date
from ledgerflow.plans.invoice_topic import INVOICES_TOPIC, quarantine_reason, topic_records
from ledgerflow.schemas import INVOICE_FIELDS
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.json_files import parse_invoice_files
from ledgerflow.sources.topics import publish, restore_archive

DEAD_LETTERS = "invoices-dlq"
REQUIRED = ("invoice_id", "customer_id", "amount")
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def member(members: Column, name: str) -> Column:
    """An object's value by name, also if the name came in another case or with commas or spaces around it.

    The exact name wins; of several others, the first in their order.
    """
    similar = F.map_filter(members, lambda key, _: F.lower(F.btrim(key, F.lit(", "))) == name)
    return F.when(F.map_contains_key(members, name), F.try_element_at(members, F.lit(name))).otherwise(F.get(F.map_values(similar), F.lit(0)))


def repaired(members: Column) -> list[Column]:
    """The typed fields of an invoice, with known dirt repaired; what cannot be read is null."""

    def text(name: str) -> Column:
        value = member(members, name)
        plain = F.when(F.schema_of_variant(value) == "STRING", F.trim(F.try_variant_get(value, "$", "string")))
        return F.nullif(plain, F.lit(""))

    def day(name: str) -> Column:
        turned = F.regexp_replace(text(name), r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")
        return parse_strict_date(turned).alias(name)

    written = text("amount")
    amount = F.coalesce(F.when(written.rlike(NUMBER_LAYOUT), written.try_cast("double")), _number(member(members, "amount")))
    ids = [F.translate(text(name), _LOWER, _UPPER).alias(name) for name in ("invoice_id", "customer_id")]
    return [*ids, amount.alias("amount"), day("invoice_date"), day("due_date")]


def _number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return F.when(~kind.isin("STRING", "BOOLEAN"), F.try_variant_get(value, "$", "double"))


def _with_lacks(objects: DataFrame) -> DataFrame:
    missing = F.array_compact(F.array(*(F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED)))
    return objects.withColumn("lacks", missing)


def build_silver(files: DataFrame, records: DataFrame, folder: str) -> DataFrame:
    """Writes ``invoices``, one typed row for each invoice id, and ``quarantine``, the objects that lack
    an id, a customer or an amount, under ``folder``; returns the invoices.

    An invoice's latest object counts.  At equal times the topic beats files, then the higher
    partition and offset, or the greater file name and the later object.
    """
    none = F.lit(None)
    in_files = parse_invoice_files(files).where("status = 'valid'").select("file_name", "received_at", F.posexplode("objects").alias("number", "members"))
    landed = in_files.select(
        *repaired(F.col("members")), F.col("received_at").alias("updated_at"), F.lit("file").alias("source"),
        none.cast("int").alias("partition"), none.cast("bigint").alias("offset"), "file_name", "number",
    )
    texts = records.withColumn("text", bytes_to_text("value")).where(F.col("text").rlike(OBJECT_START))
    bodies = texts.withColumn("members", F.try_variant_get(parse_single_json("text"), "$", "map<string,variant>")).where("members is not null")
    sent = bodies.select(
        *repaired(F.col("members")), F.col("timestamp").alias("updated_at"), F.lit("topic").alias("source"),
        "partition", "offset", none.cast("string").alias("file_name"), none.cast("int").alias("number"),
    )
    objects = _with_lacks(landed.union(sent.distinct()))  # a record can be archived several times
    objects.withColumn("usable", F.size("lacks") == 0).write.partitionBy("usable").parquet(f"{folder}/objects")
    spark = objects.sparkSession
    checked = spark.read.schema(objects.withColumn("usable", F.lit(True)).schema).parquet(f"{folder}/objects")
    checked.where("not usable").drop("usable").write.parquet(f"{folder}/quarantine")
    order = ["updated_at", (F.col("source") == "topic").alias("from_topic"), "partition", "offset", "file_name", "number"]
    latest = F.max(F.struct(*order, "customer_id", "amount", "invoice_date", "due_date", "source")).alias("last")
    current = checked.where("usable").groupBy("invoice_id").agg(latest, F.count("*").alias("copies"))
    fields = [f"last.{name}" for name in ("customer_id", "amount", "invoice_date", "due_date", "updated_at", "source")]
    current.select("invoice_id", *fields, "copies").write.parquet(f"{folder}/invoices")
    return spark.read.parquet(f"{folder}/invoices")


def invoice_silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current invoices from the landed files and the topic together."""
    records = topic_records(spark, tables_dir).select("value", "timestamp", "partition", "offset")
    files = spark.read.parquet(table_path(tables_dir, "invoice_files"))
    return build_silver(files, records, run_dir(spark, "invoice-silver"))


def redrive(records: DataFrame, topic: str, outcomes: str) -> DataFrame:
    """Publishes to ``topic`` every valid invoice among the dead letters of ``records`` that its invoices lack.

    Returns each dead letter's ``outcome``, which is stored at ``outcomes`` first: the rule that it
    breaks, ``delivered`` if the topic has its invoice, ``superseded`` if a later dead letter has
    the same one, or ``republished``.
    """
    both = records.where(F.col("topic").isin(INVOICES_TOPIC, DEAD_LETTERS)).withColumn("text", bytes_to_text("value"))
    decoded = decode_json(both, "text", INVOICE_FIELDS, "invoice").select(
        "topic", "partition", "offset", "timestamp", "invoice.invoice_id", quarantine_reason(F.col("text"), F.col("invoice")).alias("reason")
    )
    dead, sent = decoded.where(F.col("topic") == DEAD_LETTERS).distinct(), decoded.where((F.col("topic") == INVOICES_TOPIC) & F.col("reason").isNull())
    delivered = sent.select("invoice_id", F.lit("delivered").alias("delivered")).distinct()
    known = dead.join(delivered, "invoice_id", "left").withColumn("known", F.coalesce("reason", "delivered"))
    place = F.struct("timestamp", "partition", "offset")
    last = known.where("known is null").groupBy("invoice_id").agg(F.max(place).alias("last"))
    outcome = F.coalesce("known", F.when(place == F.col("last"), "republished").otherwise("superseded"))
    known.join(last, "invoice_id", "left").select("partition", "offset", "invoice_id", outcome.alias("outcome")).write.parquet(outcomes)

    result = records.sparkSession.read.parquet(outcomes)
    lost = result.where("outcome = 'republished'").select("partition", "offset")
    messages = records.where(F.col("topic") == DEAD_LETTERS).join(lost, ["partition", "offset"], "left_semi").distinct()
    publish(messages, topic, INVOICES_TOPIC, order_by=["timestamp", "partition", "offset"])
    return result


def invoice_dlq_redrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each dead letter; valid ones that were never delivered are on the topic afterwards."""
    use_utc(spark)
    folder = run_dir(spark, "dlq-redrive")
    records = spark.read.parquet(table_path(tables_dir, "invoice_records"))
    restore_archive(records, INVOICES_TOPIC, f"{folder}/topic")
    return redrive(records, f"{folder}/topic", f"{folder}/outcomes")
