"""Joins that stay balanced when one key holds most of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.spread import spread_join


@pytest.fixture
def shuffled_joins(spark):
    """Joins by shuffling, as for tables too large to broadcast, in partitions left as they are."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_frequent_key_is_dealt_over_tasks(spark, shuffled_joins):
    rows = spark.range(9000).select(F.when(F.col("id") % 10 < 9, "hot").otherwise(F.col("id").cast("string")).alias("key"), "id")
    facts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    joined = spread_join(rows, facts, "key")
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 9000
    assert max(sizes) < 9000 / 2
    assert {tuple(r) for r in joined.groupBy("key", "n").count().where("n != count").collect()} == set()


def test_nulls_repeats_and_unknown_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), (None, 2), ("b", 3), ("c", 4)], "key string, x int")
    facts = spark.createDataFrame([("a", 10), ("c", None), ("d", 5), (None, 7)], "key string, fact int")
    got = Counter(map(tuple, spread_join(rows, facts, "key").select("key", "x", "fact").collect()))
    assert got == Counter({("a", 1, 10): 2, ("a", None, 10): 1, ("c", 4, None): 1})
    assert spread_join(rows.limit(0), facts, "key").count() == 0
