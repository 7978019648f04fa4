"""Approximate answers stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import invoice_topic, sensors, trades
from tests.conftest import table_dirs


def _within(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_distinct_customers_per_day(spark, tables_dir):
    exact = (
        invoice_topic._flat(spark, tables_dir, "customer_id", "timestamp")
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.to_date(F.col("timestamp").cast("timestamp_ntz")).alias("day"))
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("r"))
    )
    truth = {r.day: (r.n, r.r) for r in exact.collect()}
    got = invoice_topic.distinct_customers_daily_approx(spark, tables_dir).collect()
    assert len(got) == len(truth)
    for r in got:
        assert r.records == truth[r.day][1]
        assert _within(r.customers, truth[r.day][0]), (r.day, r.customers, truth[r.day][0])


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_distinct_sensors_per_hour(spark, tables_dir):
    d = sensors._decoded(spark, tables_dir).where(F.col("ID").isNotNull() & F.col("CreatedTime").isNotNull())
    exact = d.groupBy(F.window("CreatedTime", "1 hour").start.alias("start")).agg(F.count_distinct("ID").alias("n"))
    truth = {r.start: r.n for r in exact.collect()}
    for r in sensors.sensor_distinct_per_hour(spark, tables_dir).collect():
        assert _within(r.sensors, truth[r.start])


def _rank_ok(values, q, got):
    """``got`` is one of the values and its rank is within 1% of n (at least 1) of q·n."""
    values = sorted(values)
    n = len(values)
    slack = max(1, math.ceil(0.01 * n))
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return positions and any(abs(p - q * n) <= slack for p in positions)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_trade_amount_quantiles(spark, tables_dir):
    t = trades.decode_trades(trades._messages(spark, tables_dir)).where(
        F.col("CreatedTime").isNotNull() & F.col("Amount").isNotNull()
    )
    per_day = {}
    for r in t.select(F.to_date("CreatedTime").alias("day"), "Amount").collect():
        per_day.setdefault(r.day, []).append(r.Amount)
    for r in trades.trade_amount_quantiles(spark, tables_dir).collect():
        vals = per_day[r.day]
        assert r.trades == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v), (r.day, q, v)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_sensor_reading_quantiles(spark, tables_dir):
    d = sensors._complete(spark, tables_dir)
    groups = {}
    for r in d.select("ID", F.to_date("CreatedTime").alias("day"), "Reading").collect():
        groups.setdefault((r.ID, r.day), []).append(r.Reading)
    for r in sensors.sensor_reading_quantiles(spark, tables_dir).collect():
        vals = groups[(r.ID, r.day)]
        assert r.readings == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.95, r.p95)
