"""Streaming behaviour: watermarks, replays, resumes and the two gold-table modes agree."""

import datetime
import json
import os

from pyspark.sql import functions as F

from ledgerflow.operators.merge import merge_rows
from ledgerflow.operators.watermark import counts_for_window, with_watermark_in_force
from ledgerflow.plans import customer_totals, sensors
from ledgerflow.session import run_dir
from ledgerflow.streaming.sinks import BucketedUpsert, for_each_batch
from tests.helpers import tables_folder, write_table

T = datetime.datetime
TOTALS = "customer_id string, total_amount double"


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_watermark_replay_on_late_rows(spark):
    # One row per load; a 20-minute watermark and one-hour windows.
    rows = [(1, T(2024, 1, 1, 10, 0), 1), (2, T(2024, 1, 1, 12, 0), 2), (3, T(2024, 1, 1, 12, 1), 4),
            (4, T(2024, 1, 1, 10, 1), 8), (5, T(2024, 1, 1, 11, 35), 16)]
    df = spark.createDataFrame(rows, "load bigint, t timestamp_ntz, v bigint")
    marked = with_watermark_in_force(df, "load", "t", "20 minutes").withColumn("w", F.window("t", "1 hour"))
    counted = marked.where(counts_for_window("w.end", "watermark"))
    update = {r.start.hour: r.s for r in counted.groupBy(F.col("w.start").alias("start")).agg(F.sum("v").alias("s")).collect()}
    assert update == {10: 1, 11: 16, 12: 6}


def test_update_mode_stream_matches_replay(spark):
    folder = tables_folder()
    # Made-up sensor readings in four loads; the third load holds rows behind the watermark.
    loads = {
        1: [("s1", "2026-03-01 10:00:00", 5.0), ("s2", "2026-03-01 10:07:00", 7.0)],
        2: [("s1", "2026-03-01 11:30:00", 3.0)],
        3: [("s2", "2026-03-01 10:02:00", 99.0), ("s1", "2026-03-01 11:05:00", 8.0)],
        4: [("s2", "2026-03-01 12:00:00", 1.0), ("s1", "2026-03-01 11:59:59", 4.0)],
    }
    rows = [(k, json.dumps({"CreatedTime": t, "Reading": r}), load) for load, rs in loads.items() for k, t, r in rs]
    write_table(spark, folder, "sensor_messages", rows, "key string, value string, load_id bigint")
    replayed = _multiset(sensors.sensor_peak_update_mode(spark, folder))

    run = run_dir(spark, "test-update-stream")
    topic, table = run + "/topic", run + "/table"
    sink = BucketedUpsert(table, "start", "start timestamp_ntz, end timestamp_ntz, MaxReading double", buckets=4)
    sink.create_if_absent(spark)
    for load, rs in loads.items():
        spark.createDataFrame(
            [(k, json.dumps({"CreatedTime": t, "Reading": r})) for k, t, r in rs], "key string, value string"
        ).coalesce(1).write.mode("append").parquet(topic)
        stream = spark.readStream.schema("key string, value string").parquet(topic)
        for_each_batch(sensors.peak_stream(stream), sink, run + "/checkpoint", "test-update-stream", "update")
    streamed = _multiset(sink.read(spark).select("start", "end", "MaxReading"))
    assert streamed == replayed
    assert all(r[2] != 99.0 for r in streamed if r[0] <= T(2026, 3, 1, 10, 5))


def test_upsert_replay_leaves_table_unchanged(spark):
    path = run_dir(spark, "test-upsert") + "/gold"
    sink = BucketedUpsert(path, "customer_id", TOTALS, buckets=4)
    sink.create_if_absent(spark)
    first = spark.createDataFrame([("a", 1.0), (None, 2.0), ("b", None)], TOTALS)
    sink(first, 0)
    second = spark.createDataFrame([("a", 5.0), (None, 3.0), ("c", 4.0)], TOTALS)
    sink(second, 1)
    after = _multiset(sink.read(spark).select("customer_id", "total_amount"))
    sink(second, 1)
    assert _multiset(sink.read(spark).select("customer_id", "total_amount")) == after
    assert after == sorted([("a", 5.0), (None, 3.0), ("b", None), ("c", 4.0)], key=_key)


def test_a_streamed_merge_writes_one_file_a_bucket_and_reads_its_source_once(spark):
    run = run_dir(spark, "test-merge-files")
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    sink = BucketedUpsert(f"{run}/gold", "customer_id", TOTALS, buckets=2)
    sink.create_if_absent(spark)
    spark.range(200).selectExpr("string(id) AS customer_id", "double(id) AS total_amount").write.parquet(f"{run}/in")
    stream = spark.readStream.schema(TOTALS).parquet(f"{run}/in").repartition(4)
    for_each_batch(stream, sink, f"{run}/checkpoint", "test-merge-files", "append")
    assert sink.read(spark).count() == 200
    assert len(sink.read(spark).inputFiles()) == 2

    source = spark.range(50).selectExpr("string(id) AS customer_id", "-1D AS total_amount").mapInArrow(counted, TOTALS)
    merged = merge_rows(sink.read(spark), source, ["customer_id"])
    assert merged.where("total_amount = -1").count() == 50
    assert computed.value == 50


def _sf(root):
    return os.path.join(root, "sf0.001")


def test_upsert_equals_replace_and_reset(spark, data_root):
    replace = _multiset(customer_totals.customer_totals_replace(spark, _sf(data_root)))
    assert _multiset(customer_totals.customer_totals_upsert(spark, _sf(data_root))) == replace
    assert _multiset(customer_totals.customer_totals_reset_recompute(spark, _sf(data_root))) == replace


def test_resumed_ingest_lands_every_record_once(spark, data_root):
    once = _multiset(customer_totals.invoice_bronze_ingest(spark, _sf(data_root)))
    resumed = _multiset(customer_totals.invoice_ingest_resume(spark, _sf(data_root)))
    assert resumed == once


def test_trade_update_stream_matches_replay(spark):
    from ledgerflow.plans import trades

    folder = tables_folder()

    def trade(ts, kind, amount):
        return json.dumps({"CreatedTime": ts, "Type": kind, "Amount": amount, "BrokerCode": "B"})

    # Made-up trades in four loads; the third load brings a trade behind the watermark.
    loads = {
        1: [("t1", trade("2026-03-01 10:01:00", "BUY", 5.0)), ("t2", trade("2026-03-01 10:20:00", "SELL", 2.0))],
        2: [("t3", trade("2026-03-01 11:30:00", "BUY", 1.0))],
        3: [("t4", trade("2026-03-01 10:05:00", "BUY", 50.0)), ("t5", trade("2026-03-01 11:01:00", "SELL", 3.0))],
        4: [("t6", trade("2026-03-01 12:00:00", "HOLD", 9.0)), ("t7", trade("bad", "BUY", 1.0))],
    }
    rows = [(k, v, load) for load, rs in loads.items() for k, v in rs]
    write_table(spark, folder, "trade_messages", rows, "key string, value string, load_id bigint")
    replayed = _multiset(trades.trade_window_late_update(spark, folder))

    run = run_dir(spark, "test-trade-stream")
    topic, table = run + "/topic", run + "/table"
    sink = BucketedUpsert(table, "start", "start timestamp_ntz, end timestamp_ntz, TotalBuy double, TotalSell double", 4)
    sink.create_if_absent(spark)
    for load, rs in loads.items():
        spark.createDataFrame(rs, "key string, value string").coalesce(1).write.mode("append").parquet(topic)
        stream = spark.readStream.schema("key string, value string").parquet(topic)
        for_each_batch(trades.windowed_stream(stream), sink, run + "/checkpoint", "test-trade-stream", "update")
    assert _multiset(sink.read(spark).select("start", "end", "TotalBuy", "TotalSell")) == replayed
    assert (T(2026, 3, 1, 10, 0), T(2026, 3, 1, 10, 15), 5.0, 0.0) in replayed
