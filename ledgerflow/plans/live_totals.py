"""Bronze and gold side by side: two streams that keep running and are joined by a named table.

One stream lands decoded topic records in a bronze table.  The other follows that table by its
name and keeps the all-time total of each customer in a gold table.  Tables, queries and
checkpoints have fixed names, so a new process that is given the same names and folder goes on
where the last one stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.codec import exact_sum, utc_date
from ledgerflow.operators.aggregates import keyed_total
from ledgerflow.schemas import BRONZE_SCHEMA, GOLD_TOTALS_SCHEMA
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources.tables import follow_table, read_snapshot
from ledgerflow.sources.topics import KafkaConnection, decode_envelope, read_topic_stream, restore_archive
from ledgerflow.streaming.sinks import BucketedUpsert

TOPIC = "invoices"
PROGRESS_SCHEMA = "week date, bronze_rows bigint, customers bigint, total_amount double"


@dataclass
class LiveTotals:
    """The two streams over ``source``, a topic folder or a Kafka cluster.

    ``folder`` holds the tables' files and the checkpoints.  At most ``files_at_once`` new files,
    or ``records_at_once`` new Kafka records, go into one micro-batch, so the first one over a
    long topic is bounded too.
    """

    spark: SparkSession
    source: str | KafkaConnection
    folder: str
    bronze: str = "invoice_bz"
    gold: str = "invoice_gl"
    buckets: int = 16
    files_at_once: int = 1000
    records_at_once: int = 10_000_000
    _running: list[StreamingQuery] = field(default_factory=list, init=False)

    def create_tables(self) -> None:
        """Registers both tables under their names; files that are already there stay."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.bronze} ({BRONZE_SCHEMA}) USING parquet LOCATION '{self.folder}/{self.bronze}'")
        self._upsert = BucketedUpsert(f"{self.folder}/{self.gold}", "customer_id", GOLD_TOTALS_SCHEMA, self.buckets, self.gold)
        self._upsert.create_if_absent(self.spark)

    def forget_tables(self) -> None:
        """Frees the tables' names.  Their files stay."""
        for table in (self.bronze, self.gold):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def start(self) -> LiveTotals:
        """Starts both streams, or resumes them from their checkpoints."""
        use_utc(self.spark)
        self.create_tables()
        records = read_topic_stream(self.spark, self.source, TOPIC, self.files_at_once, self.records_at_once)
        landed = decode_envelope(records).select("key", "value", "topic", "timestamp")
        self._running = [self._writer(landed, self.bronze).outputMode("append").format("parquet").toTable(self.bronze)]
        rows = follow_table(self.spark, self.bronze, self.files_at_once)
        totals = keyed_total(rows.select("value.customer_id", "value.amount"), ["customer_id"], "amount")
        self._running.append(self._writer(totals, self.gold).outputMode("update").foreachBatch(self._upsert).start())
        return self

    def _writer(self, rows: DataFrame, table: str):
        return rows.writeStream.queryName(table).option("checkpointLocation", f"{self.folder}/checkpoints/{table}")

    def catch_up(self) -> None:
        """Waits until all records that have arrived are in both tables; raises what made a stream fail."""
        for query in self._running:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self._running:
            query.stop()
        self._running = []

    def __enter__(self) -> LiveTotals:
        return self.start()

    def __exit__(self, *error: object) -> None:
        self.stop()

    def summary(self) -> DataFrame:
        """One row: rows in bronze, customers in gold, and the sum of their totals."""
        landed = read_snapshot(self.spark, self.bronze).agg(F.count("*").alias("bronze_rows"))
        totals = read_snapshot(self.spark, self.gold).agg(F.count("*").alias("customers"), exact_sum("total_amount").alias("total_amount"))
        return landed.join(totals)


def weekly_progress(spark: SparkSession, archive: DataFrame, folder: str) -> DataFrame:
    """How the tables grow while the records of one week after the other reach the topic.

    Both streams run throughout.  Each week's row is stored before the next week begins.
    """
    topic, progress = f"{folder}/topic", f"{folder}/progress"
    records = archive.where(F.col("topic") == TOPIC)
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").parquet(progress)
    restore_archive(records.limit(0), TOPIC, topic)
    week = F.trunc(utc_date("timestamp"), "week").alias("week")
    live = LiveTotals(spark, topic, folder)
    live.forget_tables()
    with live:
        for (monday,) in records.select(week).distinct().orderBy("week").collect():
            # A range of times, unlike the week, is checked against the statistics of the archive's files.
            start = F.lit(monday).cast("timestamp")
            arriving = records.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr("INTERVAL 7 DAYS")))
            restore_archive(arriving, TOPIC, topic)
            live.catch_up()
            live.summary().select(F.lit(monday).alias("week"), "*").write.mode("append").parquet(progress)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress)


def customer_totals_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed, customers and their total after each week of the invoice archive."""
    use_utc(spark)
    archive = spark.read.parquet(table_path(tables_dir, "invoice_records"))
    return weekly_progress(spark, archive, run_dir(spark, "totals-live"))
