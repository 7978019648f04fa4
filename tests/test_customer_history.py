"""Histories of totals, totals joined to arriving invoices, and fields of messages, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from ledgerflow.plans import customer_history, message_fields
from ledgerflow.schemas import TOPIC_RECORD_SCHEMA
from tests.helpers import tables_folder, write_table

D = dt.date


def test_periods_of_a_total(spark):
    rows = [
        ("a", D(2024, 1, 1), None), ("a", D(2024, 1, 3), 0.1), ("a", D(2024, 1, 3), 0.2), ("a", D(2024, 1, 4), 0.7), ("a", D(2024, 1, 5), -0.7),
        ("a", D(2024, 1, 5), 0.7), ("a", D(2024, 1, 9), 0.0), ("a", D(2024, 1, 10), 1e30), ("b", D(2024, 1, 2), 5.0), (None, D(2024, 1, 1), 1.0),
    ]
    periods = customer_history.total_periods(spark.createDataFrame(rows, "customer_id string, day date, amount double"))
    assert {tuple(row) for row in periods.collect()} == {
        ("a", D(2024, 1, 1), D(2024, 1, 2), None),
        ("a", D(2024, 1, 3), D(2024, 1, 3), 0.3),
        ("a", D(2024, 1, 4), D(2024, 1, 9), 1.0),
        ("a", D(2024, 1, 10), None, 1e30),
        ("b", D(2024, 1, 2), None, 5.0),
    }


def test_no_invoice_is_lost_or_repeated_by_the_join(spark):
    totals = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", None), (None, 9.0), ("A", 7.0)], "customer_id string, total_amount double")
    invoices = spark.createDataFrame([("a", 0), ("a", 1), ("b", 2), ("c", 3), (None, 4), ("a ", 5)], "customer_id string, n int")
    found = customer_history.with_prior_total(invoices, totals).select("n", "known", "prior_total")
    assert Counter(tuple(row) for row in found.collect()) == Counter(
        [(0, True, 3.0), (1, True, 3.0), (2, True, None), (3, False, None), (4, False, None), (5, False, None)]
    )


def test_fields_are_listed_with_their_types(spark):
    texts = [
        '{"a": 1, "A": "1", "b c": null, "d.e": {"x": 1}, "f": [1], "g": true}', '{"a": "1", "a": 2.5}', ' {"a": "x"}', "{}", "[1]", '{"a": 1', None, "7", "",
    ]
    found = message_fields.field_inventory(message_fields.message_fields(spark.createDataFrame([(text,) for text in texts], "value string")))
    assert {tuple(row) for row in found.collect()} == {
        ("a", "number", 2, 0.5), ("a", "string", 1, 0.25), ("A", "string", 1, 0.25), ("b c", "null", 1, 0.25),
        ("d.e", "object", 1, 0.25), ("f", "array", 1, 0.25), ("g", "boolean", 1, 0.25),
    }


def test_archive_copies_count_once(spark):
    folder = tables_folder()
    record = (b"k", json.dumps({"due_date,": "2024-01-01"}).encode(), "invoices", 0)
    rows = [(*record, offset, dt.datetime(2024, 1, 1), 0) for offset in (1, 1, 2)]
    write_table(spark, folder, "invoice_records", rows, TOPIC_RECORD_SCHEMA)
    for name in ("trade_messages", "sensor_messages"):
        write_table(spark, folder, name, [("k", '{"x": 1}', 1)] * 2 if name[0] == "t" else [], "key string, value string, load_id bigint")
    found = message_fields.message_field_inventory(spark, folder).where(F.col("share") == 1)
    assert {tuple(row) for row in found.collect()} == {("invoice_records", "due_date,", "string", 2, 1.0), ("trade_messages", "x", "number", 2, 1.0)}
