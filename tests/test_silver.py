"""The clean invoice table, redriven dead letters, and lags over several tasks, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerflow.operators.windows import changes_in_number, earlier_max
from ledgerflow.plans import silver
from ledgerflow.schemas import TOPIC_RECORD_SCHEMA
from tests.helpers import tables_folder

T, D = dt.datetime, dt.date
NOON = T(2024, 1, 1, 12)


def _record(topic, partition, offset, body, minutes=0, key=b"k"):
    return key, body if body is None else json.dumps(body).encode(), topic, partition, offset, NOON + dt.timedelta(minutes=minutes), 0


def _invoice(number, customer="c", amount=1.0, day="2024-01-05", **more):
    return {"invoice_id": number, "customer_id": customer, "amount": amount, "invoice_date": day, "due_date": day} | more


def test_dirt_is_repaired_and_the_latest_object_counts(spark):
    files = [
        ("a.json", NOON, json.dumps([_invoice("i1", amount=1), _invoice("i1 ", amount=2), _invoice("i4", " ", 3)])),
        ("b.json", NOON, json.dumps([{"Invoice_ID": "i2", "customer_id": " c2 ", "amount": 5, "due_date,": "03/02/2024"}])),
        ("broken.json", NOON, "[{]"),
    ]
    wrong = {"Invoice_id": "no", " AMOUNT ,": "1e2", "customer_id": "ß", "invoice_id": "i3"}
    records = [
        _record("invoices", 0, 1, _invoice("I1", "late", "7.50", "31/12/2023")),
        _record("invoices", 0, 1, _invoice("I1", "late", "7.50", "31/12/2023")),
        _record("invoices", 1, 0, wrong, 5),
        _record("invoices", 1, 1, _invoice("i3", "c", "12d", "2024-02-30"), 9),
        _record("invoices", 1, 2, [1], 9),
        _record("invoices", 1, 3, None, 9),
    ]
    folder = tables_folder()
    built = silver.build_silver(
        spark.createDataFrame(files, "file_name string, received_at timestamp, body string"), spark.createDataFrame(records, TOPIC_RECORD_SCHEMA), folder
    )
    assert {tuple(row) for row in built.collect()} == {
        ("I1", "LATE", 7.5, D(2023, 12, 31), D(2023, 12, 31), NOON, "topic", 3),
        ("I2", "C2", 5.0, None, D(2024, 2, 3), NOON, "file", 1),
        ("I3", "ß", 100.0, None, None, NOON + dt.timedelta(minutes=5), "topic", 1),
    }
    aside = {(row.invoice_id, tuple(row.lacks)) for row in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert aside == {("I4", ("customer_id",)), ("I3", ("amount",))}


def test_dead_letters_are_published_once(spark):
    dead = [
        _record("invoices-dlq", 0, 0, _invoice("sent")),
        _record("invoices-dlq", 0, 1, _invoice("lost"), 1),
        _record("invoices-dlq", 0, 2, _invoice("lost", amount=2.0), 1, None),
        _record("invoices-dlq", 1, 0, _invoice("lost"), 0),
        _record("invoices-dlq", 1, 1, _invoice("bad", amount="x"), 3),
        _record("invoices-dlq", 1, 2, None),
    ]
    sent = [_record("invoices", 0, 0, _invoice("sent")), _record("invoices", 0, 1, _invoice("bad", amount=None))]
    records, topic = spark.createDataFrame((dead + sent) * 2, TOPIC_RECORD_SCHEMA), tables_folder() + "/topic"
    outcomes = silver.redrive(records, topic, topic + "-first")
    assert sorted(tuple(row) for row in outcomes.select("partition", "offset", "outcome").collect()) == [
        (0, 0, "delivered"), (0, 1, "superseded"), (0, 2, "republished"), (1, 0, "superseded"), (1, 1, "bad_amount"), (1, 2, "unreadable"),
    ]
    published = spark.read.parquet(topic)
    assert [(row.key, row.value, row.topic) for row in published.collect()] == [(None, dead[2][1], "invoices")]
    again = silver.redrive(records.union(published), topic, topic + "-second")
    assert again.where("outcome = 'republished'").isEmpty() and spark.read.parquet(topic).count() == 1


def test_largest_earlier_value_over_several_tasks(spark):
    values = [(n * 37) % 101 for n in range(400)]
    rows = [("busy", n, value) for n, value in enumerate(values)] + [("other", 5, 1), (None, 1, 9), (None, 2, 3)]
    found = earlier_max(spark.createDataFrame(rows, "k string, n int, v int").repartition(5), "k", "n", "v", "before")
    expected = {("busy", n): max(values[:n], default=None) for n in range(400)} | {("other", 5): None, (None, 1): None, (None, 2): 9}
    assert {(row.k, row.n): row.before for row in found.collect()} == expected


def test_number_of_open_intervals(spark):
    rows = [(0, 10), (5, 10), (10, 12), (3, 5), (20, 21)]
    found = changes_in_number(spark.createDataFrame(rows, "a int, b int"), "a", "b", "open").orderBy("at")
    assert [tuple(row) for row in found.collect()] == [(0, 1), (3, 2), (10, 1), (12, 0), (20, 1), (21, 0)]
    assert changes_in_number(spark.createDataFrame([], "a int, b int"), "a", "b", "open").where(F.lit(True)).collect() == []
