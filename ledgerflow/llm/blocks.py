"""Work on blocks: rows of a table in groups that one task can hold, met by a set of queries in parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of a query set that are broadcast together.  Whoever packs the parts bounds the size of one.
PARTS_AT_ONCE = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there with all its components, each a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN counts as larger
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def number_of_parts(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def spread(blocks: DataFrame, count: int) -> DataFrame:
    """Blocks dealt over tasks: each is little data but much work, so Spark must not put many in one task."""
    spark = blocks.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return blocks.repartition(min(count, tasks))


def meet(
    blocks: DataFrame, queries: DataFrame, parts: int, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """What ``work`` returns for every block with every part of a query set.

    ``queries`` has one row for each ``part`` from 0 to ``parts - 1``; missing ones are empty.
    The parts are broadcast, ``PARTS_AT_ONCE`` at a time, so that a query set of any size passes.
    """
    results = []
    for first in range(0, parts, PARTS_AT_ONCE):
        last = min(first + PARTS_AT_ONCE, parts) - 1
        some = F.broadcast(queries.where(F.col("part").between(first, last)))
        each = blocks.withColumn("part", F.explode(F.sequence(F.lit(first), F.lit(last))))
        results.append(each.join(some, "part").mapInArrow(work, schema))
    return reduce(DataFrame.union, results)
