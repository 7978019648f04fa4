"""Watermarked windows: which ones each micro-batch writes, and that batches of any size agree."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerflow.plans import sensors, trades
from ledgerflow.streaming.sinks import BucketedUpsert
from tests.helpers import tables_folder, write_table

T = dt.datetime
SCHEMA = "key string, value string, load_id bigint"

# Made-up readings; loads 3 and 5 bring rows behind the watermark, and load 4 is missing.
LOADS = {
    1: [("10:00:00", 5.0), ("10:07:00", 7.0)],
    2: [("11:30:00", 3.0)],
    3: [("10:02:00", 99.0), ("11:05:00", 8.0)],
    5: [("12:00:00", 1.0), ("11:29:59", 4.0), ("10:01:00", 50.0), ("bad", 1.0)],
    6: [("12:01:00", None)],
}


def _readings(spark, loads):
    folder = tables_folder()
    rows = [("s", json.dumps({"CreatedTime": f"2026-03-01 {t}", "Reading": r}), load) for load, some in loads.items() for t, r in some]
    write_table(spark, folder, "sensor_messages", rows, SCHEMA)
    return folder


def _windows(peaks: dict[str, float | None]) -> set[tuple]:
    starts = {T.fromisoformat(f"2026-03-01 {start}"): peak for start, peak in peaks.items()}
    return {(start, start + dt.timedelta(minutes=15), peak) for start, peak in starts.items()}


# The watermark is 09:37 in load 2, 11:00 in loads 3 and 5, and 11:30 in load 6.
CLOSED = _windows({"09:50": 5.0, "09:55": 7.0, "10:00": 7.0, "10:05": 7.0, "10:55": 8.0, "11:00": 8.0, "11:05": 8.0, "11:15": 4.0})
OPEN = _windows({"11:20": 4.0, "11:25": 4.0, "11:30": 3.0, "11:50": 1.0, "11:55": 1.0, "12:00": 1.0})


@pytest.mark.parametrize("at_once, written", [(1, [4, 3, 3, 6, 3]), (2, [7, 9, 3]), (100, [14])])
def test_each_batch_upserts_only_the_windows_it_changed(spark, monkeypatch, at_once, written):
    sizes = []
    upsert = BucketedUpsert.__call__
    monkeypatch.setattr(BucketedUpsert, "__call__", lambda self, batch, n: sizes.append(batch.count()) or upsert(self, batch, n))
    found = [tuple(row) for row in sensors.sensor_peak_update_mode(spark, _readings(spark, LOADS), at_once).collect()]
    assert len(found) == len(set(found)) and set(found) == CLOSED | OPEN
    assert sizes == written


@pytest.mark.parametrize("at_once", [1, 2, 100])
def test_closed_windows_are_appended_once(spark, at_once):
    found = [tuple(row) for row in sensors.sensor_peak_append_mode(spark, _readings(spark, LOADS), at_once).collect()]
    assert len(found) == len(set(found)) and set(found) == CLOSED


def test_a_replayed_batch_counts_once(spark):
    rows = [("t", json.dumps({"CreatedTime": "2026-03-01 10:00:00", "Type": "BUY", "Amount": amount}), load) for load, amount in ((1, 0.1), (2, 0.2))]
    windows = trades.watermarked_totals(tables_folder())
    for batch_id, row in ((0, rows[:1]), (1, rows[1:]), (1, rows[1:])):
        _, added = windows._count(spark.createDataFrame(row, SCHEMA), batch_id)
    assert [row.TotalBuy for row in windows._totals(added).collect()] == [0.3]


def test_empty_tables(spark):
    folder = _readings(spark, {})
    write_table(spark, folder, "trade_messages", [], SCHEMA)
    assert sensors.sensor_peak_update_mode(spark, folder).collect() == []
    assert sensors.sensor_peak_append_mode(spark, folder).collect() == []
    assert trades.trade_window_late_update(spark, folder).collect() == []
