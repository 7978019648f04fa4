"""Topic jobs checked against plain-Python versions over the whole archived topic."""

import json
from collections import Counter, defaultdict

import pytest

from ledgerflow.plans import customer_totals, invoice_files, invoice_topic, topic_admin
from ledgerflow.session import table_path
from tests.conftest import table_dirs
from tests.test_bruteforce import py_decode, py_validate
from ledgerflow.schemas import INVOICE_FIELDS


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _records(spark, tables_dir):
    """Records of topic invoices, each (partition, offset) once."""
    rows = spark.read.parquet(table_path(tables_dir, "invoice_records")).collect()
    seen = {}
    for r in rows:
        if r.topic == "invoices":
            seen[(r.partition, r.offset)] = r
    return list(seen.values())


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_key_partition_check(spark, tables_dir):
    per_key = defaultdict(Counter)
    for r in _records(spark, tables_dir):
        if r.key is not None:
            per_key[bytes(r.key)][r.partition] += 1
    expected = sorted(
        (_text(k), len(c), sum(c.values()), min(c, key=lambda p: (-c[p], p))) for k, c in per_key.items() if len(c) >= 2
    )
    got = sorted(tuple(r) for r in topic_admin.key_partition_check(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_compaction(spark, tables_dir):
    latest = {}
    for r in _records(spark, tables_dir):
        if r.key is None:
            continue
        k = (r.partition, bytes(r.key))
        if k not in latest or r.offset > latest[k].offset:
            latest[k] = r
    expected = []
    for (p, key), r in latest.items():
        if r.value is None:
            continue
        d = py_decode(_text(r.value), INVOICE_FIELDS)
        expected.append((p, _text(key), r.offset, None if d is None else d[1], None if d is None else d[2]))
    got = [(r.partition, r.key, r.offset, r.customer_id, r.amount) for r in topic_admin.invoice_topic_compaction(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_key_mismatch(spark, tables_dir):
    expected = []
    for r in _records(spark, tables_dir):
        d = py_decode(_text(r.value), INVOICE_FIELDS)
        cust = None if d is None else d[1]
        if _text(r.key) != cust:
            expected.append((r.partition, r.offset, _text(r.key), cust))
    got = [tuple(r) for r in invoice_topic.invoice_key_mismatch(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_replay_keeps_every_record_once(spark, tables_dir):
    expected = Counter((_text(r.key), _text(r.value)) for r in _records(spark, tables_dir))
    got = Counter(tuple(r) for r in topic_admin.topic_replay(spark, tables_dir).collect())
    assert got == expected


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_end_to_end_totals(spark, tables_dir):
    totals = defaultdict(float)
    exact = defaultdict(list)
    for r in spark.read.parquet(table_path(tables_dir, "invoice_files")).collect():
        for o in py_validate(r.body) or []:
            cust = (o.get("customer_id") or [None])[0] or ""
            exact[cust].append(float((o.get("amount") or [None])[0] or 0.0))
    from decimal import Decimal

    for cust, amounts in exact.items():
        totals[cust] = float(sum(Decimal(repr(a)) for a in amounts))
    got = {r.customer_id: r.total_amount for r in invoice_files.invoice_end_to_end(spark, tables_dir).collect()}
    assert got == dict(totals)


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_bronze_equals_snapshot(spark, tables_dir):
    snapshot = sorted(map(str, invoice_topic.invoice_topic_snapshot(spark, tables_dir).collect()))
    bronze = sorted(map(str, customer_totals.invoice_bronze_ingest(spark, tables_dir).collect()))
    assert bronze == snapshot
