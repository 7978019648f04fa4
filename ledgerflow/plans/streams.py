"""Running a streaming summary into a table that is replaced whole each micro-batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import read_snapshot
from ledgerflow.streaming.sinks import ReplaceTable, for_each_batch
from ledgerflow.streaming.storage import delete_owned


class SummaryTable:
    """A catalog table kept by a complete-mode stream, with its checkpoint.

    ``reset`` drops the table and removes the checkpoint together, so the next run starts
    from the earliest input; ``run`` processes everything available and stops.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        suffix = uuid.uuid4().hex[:10]
        self.query_name = f"{name}-{suffix}"
        self.table = f"{name.replace('-', '_')}_{suffix}"
        self.checkpoint = f"{self.folder}/checkpoint"

    def reset(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        delete_owned(self.spark, self.checkpoint)
        delete_owned(self.spark, f"{self.folder}/snapshots")

    def run(self, summary: DataFrame) -> None:
        sink = ReplaceTable(self.table, f"{self.folder}/snapshots")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in summary.schema)
        sink.create_if_absent(self.spark, columns)
        for_each_batch(summary, sink, self.checkpoint, self.query_name, "complete")

    def read(self) -> DataFrame:
        return read_snapshot(self.spark, self.table)
