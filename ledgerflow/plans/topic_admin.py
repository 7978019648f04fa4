"""Topic administration jobs over the archived records: counts, gaps, volume, key checks,
compaction and replay.

Ordered questions (gaps between offsets, the winner per key) are answered with joins and
aggregates keyed on ``(topic, partition, offset)`` or on the key, so no topic partition is
ever sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import bytes_to_text, decode_json, utc_date
from ledgerflow.operators.windows import earlier_max, key_chunks, previous_in_key
from ledgerflow.schemas import INVOICE_FIELDS, TOPIC_RECORD_SCHEMA
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.topics import publish, read_archive, read_topic

INVOICES_TOPIC = "invoices"


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "invoice_records"))


def topic_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return a.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("records"),
        F.count(F.lit(1)).alias("archive_rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def offset_gaps(offsets: DataFrame) -> DataFrame:
    """Missing offset ranges per ``(topic, partition)`` from a table of present offsets.

    Each offset is compared with the one before it.  A topic partition is put in order by
    several tasks (see ``key_chunks``).
    """
    present = offsets.select(F.struct("topic", "partition").alias("log"), "offset").distinct()
    pairs = previous_in_key(key_chunks(present, "log", ["offset"]), "log", "offset")
    return pairs.where(F.col("offset") - F.col("_prev") > 1).select(
        "log.topic",
        "log.partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_gaps(_archive(spark, tables_dir))


def topic_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    size = F.octet_length("value").alias("size")
    a = _archive(spark, tables_dir).select("topic", "partition", "offset", "timestamp", "key", size).distinct()
    return a.groupBy("topic", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("size").isNull(), 1)).alias("null_values"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def key_partition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the invoices topic found in more than one partition."""
    records = read_archive(spark, table_path(tables_dir, "invoice_records"), INVOICES_TOPIC).where(F.col("key").isNotNull())
    records = records.select("key", "partition", "offset").distinct()
    per = records.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("partitions"),
            F.sum("n").alias("records"),
            F.max(F.struct("n", (-F.col("partition")).alias("neg"))).alias("top"),
        )
        .where(F.col("partitions") >= 2)
        .select(
            bytes_to_text("key").alias("key"),
            "partitions",
            F.col("records").cast("bigint").alias("records"),
            (-F.col("top.neg")).cast("int").alias("main_partition"),
        )
    )


def invoice_topic_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-compacted view: the latest record per (partition, key); a null value deletes."""
    records = read_archive(spark, table_path(tables_dir, "invoice_records"), INVOICES_TOPIC).where(F.col("key").isNotNull())
    latest = records.groupBy("partition", "key").agg(F.max(F.struct("offset", "timestamp", "value")).alias("w"))
    alive = latest.where(F.col("w.value").isNotNull()).withColumn("_text", bytes_to_text(F.col("w.value")))
    decoded = decode_json(alive, "_text", INVOICE_FIELDS, "v")
    return decoded.select(
        "partition",
        bytes_to_text("key").alias("key"),
        F.col("w.offset").alias("offset"),
        F.col("w.timestamp").alias("timestamp"),
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.amount").alias("amount"),
    )


def topic_replay(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Republish the invoices topic to a new topic with the same key and value bytes, in
    source (partition, offset) order, so records sharing a key keep their order."""
    source = read_topic(spark, table_path(tables_dir, "invoice_records"), INVOICES_TOPIC)
    target = target or run_dir(spark, "topic-replay") + "/topic"
    publish(source.select("key", "value", "partition", "offset"), target, "invoices-replay", order_by=["partition", "offset"])
    replayed = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(target)
    return replayed.select(bytes_to_text("key").alias("key"), bytes_to_text("value").alias("value"))


def invoice_create_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and day, how far the create times of producers lie behind what was appended before."""
    records = _archive(spark, tables_dir).select(F.struct("topic", "partition").alias("log"), "offset", "timestamp", "timestampType").distinct()
    lag = F.unix_micros("newest") - F.unix_micros("timestamp")
    created = earlier_max(records, "log", "offset", "timestamp", "newest").where(F.col("timestampType") == 0)
    lags = created.select("log.*", utc_date("timestamp").alias("day"), F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)).alias("lag"))
    return lags.groupBy("topic", "partition", "day").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("lag") > 0).alias("behind"),
        F.floor(F.max("lag") / 1_000_000).alias("max_lag_seconds"),
        (F.sum("lag") / F.count("*") / 1_000_000).alias("avg_lag_seconds"),
    )
