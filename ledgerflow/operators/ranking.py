"""Ranking over a whole table without funnelling it through one task.

A window with no partition key sorts every row in a single task.  ``dense_rank_desc``
instead range-partitions the distinct values (sampling splits heavy ranges), numbers them
within each partition, and shifts each partition by the count of values in the partitions
before it.  Only one small row per partition is aggregated across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir


def dense_rank_desc(df: DataFrame, value: str, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of distinct ``value``s larger than this row's (nulls excluded
    beforehand by the caller)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    distinct = (
        df.select(value)
        .distinct()
        .repartitionByRange(n, F.col(value).desc())
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    distinct = distinct.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(value).desc()))
    )
    counts = distinct.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranks = distinct.join(F.broadcast(offsets), "_part").select(
        value, (F.coalesce("_before", F.lit(0)) + F.col("_local")).cast("int").alias(out)
    )
    return df.join(ranks, value)
