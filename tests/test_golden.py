"""Small worked examples with known answers, run through the jobs end to end."""

import datetime
import json

import pytest

from ledgerflow.plans import csv_jobs, invoice_files, sensors, trades
from tests.helpers import tables_folder, write_table

T = datetime.datetime


def _trade(ts, kind, amount, broker):
    return json.dumps({"CreatedTime": ts, "Type": kind, "Amount": amount, "BrokerCode": broker})


@pytest.fixture(scope="module")
def trade_tables(spark):
    folder = tables_folder()
    rows = [
        ("1", _trade("2023-05-23 12:01:19", "BUY", 100.0, "XYZ"), 1),
        ("2", _trade("2023-05-23 12:03:19", "SELL", 200.0, "ABC"), 2),
        ("3", _trade("2023-05-23 12:05:00", "BUY", 150.0, "XYZ"), 3),
    ]
    write_table(spark, folder, "trade_messages", rows, "key string, value string, load_id bigint")
    return folder


def test_tumbling_trade_summary(spark, trade_tables):
    rows = trades.trade_window_summary(spark, trade_tables).collect()
    assert [(r.start, r.end, r.TotalBuy, r.TotalSell) for r in rows] == [
        (T(2023, 5, 23, 12, 0), T(2023, 5, 23, 12, 15), 250.0, 200.0)
    ]


def test_trade_summary_resume_equals_one_run(spark, trade_tables):
    rows = trades.trade_summary_resume(spark, trade_tables).collect()
    assert [(r.TotalBuy, r.TotalSell) for r in rows] == [(250.0, 200.0)]


def test_other_trade_types_add_zero_but_open_the_window(spark):
    folder = tables_folder()
    # Made-up trades whose types the split ignores.
    rows = [(str(i), _trade("2023-05-23 13:01:00", kind, 5.0, "X"), 1) for i, kind in enumerate(["buy", "HOLD", None])]
    write_table(spark, folder, "trade_messages", rows, "key string, value string, load_id bigint")
    got = trades.trade_window_summary(spark, folder).collect()
    assert [(r.TotalBuy, r.TotalSell) for r in got] == [(0.0, 0.0)]


SENSOR_ROWS = [
    ("1", "12:00:00", 100.0), ("2", "12:03:19", 200.0), ("3", "12:05:00", 150.0), ("4", "12:06:00", 50.0),
] + [(str(k), f"12:{k + 2:02d}:00", 50.0 * k) for k in range(5, 21)]

SENSOR_EXPECTED = [
    ("11:50", "12:05", 200.0), ("11:55", "12:10", 350.0), ("12:00", "12:15", 600.0), ("12:05", "12:20", 850.0),
    ("12:10", "12:25", 1000.0), ("12:15", "12:30", 1000.0), ("12:20", "12:35", 1000.0),
]


def test_sliding_sensor_peaks(spark):
    folder = tables_folder()
    rows = [(k, json.dumps({"CreatedTime": f"2023-05-23 {t}", "Reading": r}), 1) for k, t, r in SENSOR_ROWS]
    write_table(spark, folder, "sensor_messages", rows, "key string, value string, load_id bigint")
    got = sensors.sensor_summary_ordered(spark, folder).collect()

    def at(hm):
        h, m = hm.split(":")
        return T(2023, 5, 23, int(h), int(m))

    assert [(r.start, r.end, r.MaxReading) for r in got] == [(at(a), at(b), m) for a, b, m in SENSOR_EXPECTED]


def test_csv_doubling_with_odd_files(spark):
    folder = tables_folder()
    files = [
        ("a.csv", "id,existing_column\n1,10\n2,20\n3,30\n"),
        ("b.csv", "existing_column,id\r\n40,4\r\n\r\n50,5\r\n"),
        ("c.csv", 'ID, Existing_Column ,note\n6,"60","x, y"\n7,  2000000000 \n8,n/a\n9,\n'),
    ]
    write_table(spark, folder, "csv_files", files, "path string, body string")
    got = sorted((r.id, r.existing_column, r.processed_column) for r in csv_jobs.csv_double_job(spark, folder).collect())
    assert got == [
        (1, 10, 20), (2, 20, 40), (3, 30, 60), (4, 40, 80), (5, 50, 100), (6, 60, 120),
        (7, 2000000000, 4000000000), (8, None, None), (9, None, None),
    ]
    bad = [(r.path, r.line_no, r.column, r.text) for r in csv_jobs.csv_bad_cells(spark, folder).collect()]
    assert bad == [("c.csv", 4, "existing_column", "n/a")]
    kinds = {r.path: (r.kind, r.data_lines) for r in csv_jobs.csv_header_audit(spark, folder).collect()}
    assert kinds == {"a.csv": ("standard", 3), "b.csv": ("reordered", 2), "c.csv": ("extra_columns", 4)}


def _invoice(iid, cust, amount, due_key="due_date"):
    return {"invoice_id": iid, "customer_id": cust, "amount": amount, "invoice_date": "2024-05-22", due_key: "2024-06-22"}


INVOICES = [
    _invoice("1", "thanh", 123.45), _invoice("2", "linh", 678.90), _invoice("3", "thanh", 234.56),
    _invoice("4", "tuan", 789.01), _invoice("5", "truong", 345.67), _invoice("6", "thanh", 901.23, "due_date,"),
    _invoice("7", "linh", 456.78), _invoice("8", "tuan", 123.45), _invoice("9", "truong", 678.90),
    _invoice("10", "thanh", 234.56), _invoice("11", "ngoc", 789.01),
]


def test_invoice_file_to_customer_totals(spark):
    folder = tables_folder()
    files = [
        ("landing/a.json", T(2024, 5, 22, 8, 0), json.dumps(INVOICES, indent=2)),
        ("landing/broken.json", T(2024, 5, 22, 9, 0), json.dumps(INVOICES[:2]) + "]"),
        ("landing/trailing.json", T(2024, 5, 22, 9, 0), json.dumps(INVOICES[:2])[:-1] + ",]"),
        ("landing/quoted.json", T(2024, 5, 22, 9, 0), json.dumps([{**INVOICES[0], "amount": "1.0"}])),
        ("landing/object.json", T(2024, 5, 22, 9, 0), json.dumps(INVOICES[0])),
    ]
    write_table(spark, folder, "invoice_files", files, "file_name string, received_at timestamp, body string")
    status = {r.file_name: (r.status, r.invoices, r.incomplete) for r in invoice_files.invoice_file_validation(spark, folder).collect()}
    assert status["landing/a.json"] == ("valid", 11, 1)
    assert {k: v[0] for k, v in status.items() if k != "landing/a.json"} == {
        "landing/broken.json": "invalid", "landing/trailing.json": "invalid",
        "landing/quoted.json": "invalid", "landing/object.json": "invalid",
    }
    published = invoice_files.invoice_publish(spark, folder).collect()
    assert len(published) == 11
    assert [r.due_date for r in published if r.invoice_id == "6"] == [""]
    totals = {r.customer_id: round(r.total_amount, 2) for r in invoice_files.invoice_end_to_end(spark, folder).collect()}
    assert totals == {"thanh": 1493.80, "linh": 1135.68, "tuan": 912.46, "truong": 1024.57, "ngoc": 789.01}
