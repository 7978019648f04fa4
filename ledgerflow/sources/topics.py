"""Message topics: a live Kafka cluster or a folder of archived topic records.

Both forms give the connector's columns (``key, value, topic, partition, offset, timestamp,
timestampType``), so later stages cannot tell them apart.  A folder topic is Parquet files of
those columns; appending files is publishing, and Spark's file stream source reads it from
the earliest file on, tracking what it has read in the query's checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import bytes_to_text, decode_json
from ledgerflow.schemas import INVOICE_FIELDS, TOPIC_RECORD_SCHEMA

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _jaas_quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class KafkaConnection:
    """Connection settings for Spark's Kafka connector (SASL/PLAIN over TLS when credentials
    are given).  Credentials are escaped into the JAAS line and never logged."""

    bootstrap_servers: str
    username: str | None = None
    password: str | None = None

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            opts.update(
                {
                    "kafka.security.protocol": "SASL_SSL",
                    "kafka.sasl.mechanism": "PLAIN",
                    "kafka.sasl.jaas.config": (
                        "org.apache.kafka.common.security.plain.PlainLoginModule required "
                        f"username={_jaas_quote(self.username)} password={_jaas_quote(self.password or '')};"
                    ),
                }
            )
        return opts

    def __repr__(self) -> str:
        return f"KafkaConnection(bootstrap_servers={self.bootstrap_servers!r}, username=***)"


TopicSource = "str | KafkaConnection"


def read_topic(spark: SparkSession, source: str | KafkaConnection, topic: str) -> DataFrame:
    """Bounded read of a whole topic, each ``(partition, offset)`` once, with all record columns.

    This shuffles whole messages.  Where less than that is needed, take ``read_archive``,
    select the columns with ``partition`` and ``offset``, and apply ``distinct`` to those.
    """
    records = read_archive(spark, source, topic)
    return records if isinstance(source, KafkaConnection) else records.distinct()


def read_archive(spark: SparkSession, source: str | KafkaConnection, topic: str) -> DataFrame:
    """Bounded read of a whole topic as it lies there.

    A folder can hold a record several times: rows with equal topic, partition and offset are
    whole copies.
    """
    if isinstance(source, KafkaConnection):
        return (
            spark.read.format("kafka")
            .options(**source.options())
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select(*RECORD_COLUMNS)
        )
    records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(source)
    return records.where(F.col("topic") == topic).select(*RECORD_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    source: str | KafkaConnection,
    topic: str,
    max_files_per_trigger: int | None = None,
    max_records_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a topic from its earliest record.

    A micro-batch takes at most so many new files of a folder, or records of a Kafka topic.
    """
    if isinstance(source, KafkaConnection):
        limit = {"maxOffsetsPerTrigger": max_records_per_trigger} if max_records_per_trigger else {}
        return (
            spark.readStream.format("kafka")
            .options(**source.options(), **limit)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .select(*RECORD_COLUMNS)
        )
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).where(F.col("topic") == topic)


def restore_archive(records: DataFrame, topic: str, folder: str) -> None:
    """Append archived records of one topic to a folder topic, each ``(partition, offset)`` once
    and with their original partition, offset and time."""
    clean = records.where(F.col("topic") == topic).select(*RECORD_COLUMNS).distinct()
    clean.select(*RECORD_COLUMNS).write.mode("append").parquet(folder)


def in_key_order(messages: DataFrame, order_by: list[str]) -> DataFrame:
    """Messages with all that share a key in one task, in order.  Those without a key are spread."""
    return messages.repartition(F.coalesce(F.col("key").cast("binary"), F.col("value").cast("binary"))).sortWithinPartitions(*order_by)


def publish(
    messages: DataFrame,
    target: str | KafkaConnection,
    topic: str,
    partitions: int = 12,
    order_by: list[str] | None = None,
) -> None:
    """Send ``(key, value)`` rows as messages to a topic; equal keys go to one partition.

    On Kafka the connector picks the partition from the key, and messages that share a key are
    sent in ``order_by`` order.  On a folder topic the partition
    is a hash of the key (of the value when the key is null), and offsets increase in
    ``order_by`` order, continuing after the topic's current largest offset; offsets of a
    partition increase but may skip numbers.  A write error fails the job.
    """
    if isinstance(target, KafkaConnection):
        (
            (in_key_order(messages, order_by) if order_by else messages)
            .select("key", "value")
            .write.format("kafka")
            .options(**target.options())
            .option("topic", topic)
            .save()
        )
        return
    spark = messages.sparkSession
    try:
        base = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(target).agg(F.max("offset")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        base = None  # no folder yet: an empty topic
    start = 0 if base is None else base + 1
    ordered = messages.orderBy(*order_by) if order_by else messages
    hashed = F.xxhash64(F.coalesce(F.col("key"), F.col("value")))
    records = ordered.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(hashed, F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )
    records.write.mode("append").parquet(target)


def decode_envelope(records: DataFrame, fields: dict[str, str] = INVOICE_FIELDS) -> DataFrame:
    """Record to ``key`` text, ``value`` parsed JSON object, ``topic``, ``timestamp``; the
    ``partition`` and ``offset`` of each record are kept for later stages."""
    texts = records.select(
        bytes_to_text("key").alias("key"),
        bytes_to_text("value").alias("value_text"),
        "topic",
        "timestamp",
        "partition",
        "offset",
    )
    decoded = decode_json(texts, "value_text", fields, "value")
    return decoded.select("key", "value", "topic", "timestamp", "partition", "offset")
