"""The keyed upsert after a crash, and streams that a new process resumes by name."""

from __future__ import annotations

import pytest

from ledgerflow.session import run_dir
from ledgerflow.streaming import sinks
from ledgerflow.streaming.storage import finished_parts
from tests.helpers import tables_folder

TOTALS = "customer_id string, total_amount double"


def _totals(sink, spark):
    rows = [(row.customer_id, row.total_amount) for row in sink.read(spark).collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_a_batch_takes_effect_whole_or_not_at_all(spark, monkeypatch):
    sink = sinks.BucketedUpsert(f"{tables_folder()}/gold", "customer_id", TOTALS, 4)
    sink.create_if_absent(spark)
    sink(spark.createDataFrame([(f"c{i}", 1.0) for i in range(40)], TOTALS), 0)
    before = _totals(sink, spark)

    # A version that was begun, but never finished.
    lost = spark.createDataFrame([("c1", 7.0)], TOTALS)
    lost.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(f"{sink.path}/v=9/bucket=0")
    spark._jvm.java.io.File(f"{sink.path}/v=9/_SUCCESS").delete()
    assert _totals(sink, spark) == before == {f"c{i}": 1.0 for i in range(40)}

    def crash(*_):
        raise RuntimeError("crash")

    second = spark.createDataFrame([(f"c{i}", 2.0) for i in range(10)], TOTALS)
    again = sinks.BucketedUpsert(sink.path, "customer_id", TOTALS, 4)
    with monkeypatch.context() as patched:
        patched.setattr(sinks, "bucket_of", crash)
        with pytest.raises(RuntimeError, match="crash"):
            again(second, 1)
    assert _totals(again, spark) == before
    for _ in range(3):  # replayed
        again(second, 1)
        assert _totals(again, spark) == {f"c{i}": 2.0 if i < 10 else 1.0 for i in range(40)}


def test_replaced_versions_are_removed(spark):
    sink = sinks.BucketedUpsert(f"{run_dir(spark, 'test-versions')}/gold", "customer_id", TOTALS, 2)
    sink.create_if_absent(spark)
    for n in range(6):
        sink(spark.createDataFrame([(f"c{i}", float(n)) for i in range(20)], TOTALS), n)
    assert set(_totals(sink, spark).values()) == {5.0}
    assert len(finished_parts(spark, sink.path)) <= 5  # the empty start, and two versions of each bucket
