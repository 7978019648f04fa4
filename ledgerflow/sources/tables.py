"""Tables as batch or streaming sources, including tables standing in for topics."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def read_table_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table: the rows present now, then later appends.

    ``path`` may be a table folder or one Parquet file (read through its folder with a file
    name filter, since a stream source must be a folder).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    if not path.endswith(".parquet"):
        return False
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def follow_table(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a catalog table by its name: the rows present now, then later appends."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.table(table)


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """A fresh batch read of a catalog table that a stream maintains (no cached listing)."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
