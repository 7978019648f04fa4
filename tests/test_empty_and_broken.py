"""Empty tables, numbers too large to double, and large broken files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerflow.functions import codec
from ledgerflow.plans import csv_jobs, customer_totals, invoice_files, sensors, trades
from ledgerflow.schemas import TOPIC_RECORD_SCHEMA
from tests.helpers import tables_folder, write_table

MESSAGES = "key string, value string, load_id bigint"


@pytest.mark.parametrize(
    "job",
    [
        customer_totals.customer_totals_replace,
        customer_totals.customer_totals_upsert,
        customer_totals.customer_totals_reset_recompute,
        customer_totals.customer_totals_change_log,
        customer_totals.invoice_ingest_resume,
    ],
)
def test_an_empty_topic_gives_an_empty_table(spark, job):
    folder = tables_folder()
    write_table(spark, folder, "invoice_records", [], TOPIC_RECORD_SCHEMA)
    result = job(spark, folder)
    assert result.columns and result.collect() == []


def test_empty_message_tables(spark):
    folder = tables_folder()
    write_table(spark, folder, "sensor_messages", [], MESSAGES)
    write_table(spark, folder, "trade_messages", [], MESSAGES)
    assert sensors.sensor_profile_clusters(spark, folder).collect() == []
    assert sensors.sensor_window_peak(spark, folder).collect() == []
    assert trades.trade_window_summary(spark, folder).collect() == []


def test_a_number_too_large_to_double_does_not_stop_the_others(spark):
    folder, large = tables_folder(), 2**62 + 1
    write_table(spark, folder, "csv_files", [("a.csv", f"id,existing_column\n1,{large}\n2,3\n3,{2**31}\n")], "path string, body string")
    assert {tuple(r) for r in csv_jobs.csv_double_job(spark, folder).collect()} == {(1, large, None), (2, 3, 6), (3, 2**31, 2**32)}
    assert {tuple(r) for r in csv_jobs.csv_overflow_rows(spark, folder).collect()} == {(1, large, None), (3, 2**31, 2**32)}


def test_a_large_broken_file_is_invalid_and_the_others_publish(spark, monkeypatch):
    monkeypatch.setattr(codec, "MAX_JSON_BYTES", 50)
    invoice = {"invoice_id": "i", "customer_id": "c", "amount": 1.5, "invoice_date": "2024-01-01", "due_date": "2024-02-01"}
    whole = json.dumps([invoice] * 3)
    rows = [(name, dt.datetime(2024, 1, 1), body) for name, body in (("good", whole), ("broken", whole[:-5]), ("worse", whole + "]"))]
    folder = tables_folder()
    write_table(spark, folder, "invoice_files", rows, "file_name string, received_at timestamp, body string")
    status = {row.file_name: row.status for row in invoice_files.invoice_file_validation(spark, folder).collect()}
    assert status == {"good": "valid", "broken": "invalid", "worse": "invalid"}
    assert invoice_files.invoice_publish(spark, folder).count() == 3
