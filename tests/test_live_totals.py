"""Two continuing streams joined by a named table."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerflow.plans.customer_totals import InvoiceFlow, merge_totals
from ledgerflow.plans.live_totals import LiveTotals, customer_totals_live
from ledgerflow.schemas import TOPIC_RECORD_SCHEMA
from ledgerflow.session import run_dir
from tests.helpers import tables_folder, write_table

MONDAY = dt.datetime(2024, 1, 1)


def _record(offset, customer, amount, days):
    body = json.dumps({"customer_id": customer, "amount": amount}).encode()
    return b"k", body, "invoices", 0, offset, MONDAY + dt.timedelta(days=days), 0


def _records():
    """Made-up invoices over four weeks, the third one without any, each archived twice."""
    customers = ["a", "b", None, "c"]
    rows = [_record(n, customers[n % 4] if n > 5 else "a", None if n % 5 == 0 else n / 10, (n * 3) % 14 + (n % 3 == 0) * 14) for n in range(60)]
    return [row for row in rows if not 14 <= (row[5] - MONDAY).days < 21]


def test_gold_is_read_after_each_week(spark):
    folder, records = tables_folder(), _records()
    write_table(spark, folder, "invoice_records", records * 2, TOPIC_RECORD_SCHEMA)
    expected, totals, seen = [], defaultdict(lambda: None), 0
    for week in sorted({(r[5] - MONDAY).days // 7 for r in records}):
        for record in (r for r in records if (r[5] - MONDAY).days // 7 == week):
            body, seen = json.loads(record[1]), seen + 1
            old = totals[body["customer_id"]]
            totals[body["customer_id"]] = old if body["amount"] is None else round((old or 0) + body["amount"], 6)
        known = [total for total in totals.values() if total is not None]
        expected.append((MONDAY.date() + dt.timedelta(weeks=week), seen, len(totals), round(sum(known), 6) if known else None))
    assert len(expected) == 3
    assert [tuple(row) for row in customer_totals_live(spark, folder).orderBy("week").collect()] == expected
    assert {row.customer_id: row.total_amount for row in spark.table("invoice_gl").collect()} == dict(totals)
    assert spark.table("invoice_bz").count() == seen
    assert not [query for query in spark.streams.active if query.name in ("invoice_bz", "invoice_gl")]


def test_the_change_log_has_only_changed_totals(spark):
    flow = InvoiceFlow(spark, run_dir(spark, "test-log"), buckets=2)
    steps = [[("a", 1.0), ("b", None)], [("a", None), ("b", 2.0), ("c", None)], [("a", 0.5), ("a", -0.5), (None, 3.0)]]
    for n, step in enumerate(steps):
        rows = [_record(10 * n + i, customer, amount, 0) for i, (customer, amount) in enumerate(step)]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(flow.topic)
        flow.ingest()
        flow.change_log()
    log = {tuple(row) for row in spark.read.parquet(flow.log_path).select("batch_id", "customer_id", "total_amount").collect()}
    assert log == {(0, "a", 1.0), (0, "b", None), (1, "b", 2.0), (1, "c", None), (2, None, 3.0)}


def test_totals_are_merged_in_place(spark):
    folder = run_dir(spark, "test-merge")
    table = folder.rsplit("/", 1)[1].replace("-", "_")
    schema = "customer_id string, total_amount double"
    spark.createDataFrame([("a", 1.0), (None, 2.0), ("b", 3.0)], schema).write.parquet(f"{folder}/old")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet LOCATION '{folder}/old'")
    source = spark.createDataFrame([("a", 5.0), (None, None), ("c", 4.0)], schema)
    for _ in range(2):
        merge_totals(spark, source, table, run_dir(spark, "test-merged"))
        assert {tuple(row) for row in spark.table(table).collect()} == {("a", 5.0), (None, None), ("b", 3.0), ("c", 4.0)}


def test_a_new_process_resumes_by_name(spark):
    folder = run_dir(spark, "test-live")

    def arrive(*rows):
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(f"{folder}/topic")

    def run():
        live = LiveTotals(spark, f"{folder}/topic", folder, "resumed_bz", "resumed_gl", buckets=2)
        with live:
            live.catch_up()
        totals = {row.customer_id: row.total_amount for row in spark.table("resumed_gl").collect()}
        landed = spark.table("resumed_bz").agg(F.count("*")).first()[0]
        live.forget_tables()  # as a new process has a new catalog
        return landed, totals

    arrive(_record(0, "a", 1.0, 0), _record(1, "b", 2.0, 0))
    assert run() == (2, {"a": 1.0, "b": 2.0})
    arrive(_record(2, "a", 4.0, 1))
    assert run() == (3, {"a": 5.0, "b": 2.0})
    assert run() == (3, {"a": 5.0, "b": 2.0})
