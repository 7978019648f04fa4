"""Jobs without a SQL statement of their result, checked against plain-Python versions
over the whole input tables (sf0.001 and a small table set full of odd rows)."""

import csv
import json
import re
from collections import defaultdict

import pytest

from ledgerflow.functions.codec import bytes_to_text, decode_json
from ledgerflow.plans import csv_jobs, invoice_files
from ledgerflow.schemas import INVOICE_FIELDS, SENSOR_FIELDS, TRADE_FIELDS
from ledgerflow.session import table_path
from tests.conftest import table_dirs

TEXT = ("invoice_id", "customer_id", "invoice_date", "due_date")
INTEGER = re.compile(r"[+-]?[0-9]+")


def py_decode(text, fields):
    if text is None or text == "":
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return tuple(None for _ in fields)
    if not isinstance(obj, dict):
        return tuple(None for _ in fields)
    out = []
    for name, kind in fields.items():
        v = obj.get(name)
        if kind == "string":
            out.append(v if isinstance(v, str) else None)
        else:
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    return tuple(out)


@pytest.mark.parametrize("tables_dir", table_dirs())
@pytest.mark.parametrize(
    "table,fields,binary",
    [("invoice_records", INVOICE_FIELDS, True), ("trade_messages", TRADE_FIELDS, False), ("sensor_messages", SENSOR_FIELDS, False)],
)
def test_json_decoding_matches_python(spark, tables_dir, table, fields, binary):
    df = spark.read.parquet(table_path(tables_dir, table))
    text = bytes_to_text("value") if binary else df["value"]
    rows = decode_json(df.select(text.alias("t")), "t", fields, "j").collect()
    for r in rows:
        assert (None if r.j is None else tuple(r.j)) == py_decode(r.t, fields), r.t


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_key_text_matches_python_replacement(spark, tables_dir):
    df = spark.read.parquet(table_path(tables_dir, "invoice_records"))
    for r in df.select("key", bytes_to_text("key").alias("k")).collect():
        assert r.k == (None if r.key is None else bytes(r.key).decode("utf-8", errors="replace"))


def py_validate(body):
    try:
        arr = json.loads(body)
    except ValueError:
        return None
    if not isinstance(arr, list) or not all(isinstance(o, dict) for o in arr):
        return None
    objects = []
    for o in arr:
        low = defaultdict(list)
        for k, v in o.items():
            low[k.lower()].append(v)
        if not all(v is None or isinstance(v, str) for f in TEXT for v in low.get(f, [])):
            return None
        if not all(v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)) for v in low.get("amount", [])):
            return None
        objects.append(low)
    return objects


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_invoice_files_match_python(spark, tables_dir):
    files = spark.read.parquet(table_path(tables_dir, "invoice_files")).collect()
    parsed = {r.file_name: py_validate(r.body) for r in files}
    got = {r.file_name: (r.status, r.invoices, r.incomplete) for r in invoice_files.invoice_file_validation(spark, tables_dir).collect()}
    for name, objs in parsed.items():
        if objs is None:
            assert got[name] == ("invalid", None, None)
        else:
            lacking = sum(1 for o in objs if any(f not in o for f in TEXT + ("amount",)))
            assert got[name] == ("valid", len(objs), lacking)
    expected = []
    for objs in parsed.values():
        for o in objs or []:
            first = {f: (o.get(f) or [None])[0] for f in TEXT + ("amount",)}
            expected.append((first["customer_id"] or "", first["invoice_id"] or "", first["customer_id"] or "",
                             float(first["amount"] or 0.0), first["invoice_date"] or "", first["due_date"] or ""))
    published = [tuple(r) for r in invoice_files.invoice_publish(spark, tables_dir).collect()]
    assert sorted(published) == sorted(expected)


def _clean(cell):
    c = cell.strip()
    if len(c) >= 2 and c[0] == '"' and c[-1] == '"':
        c = c[1:-1].replace('""', '"')
    return c


def py_csv_rows(files):
    """(path, line_no, id text, existing_column text) per non-blank data line."""
    out = []
    for path, body in files:
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
        names = [_clean(n).lower() for n in next(csv.reader([lines[0]]))]
        for no, line in enumerate(lines[1:], start=2):
            if not line.strip():
                continue
            cells = next(csv.reader([line]))

            def cell(name):
                if name not in names or names.index(name) >= len(cells):
                    return None
                return _clean(cells[names.index(name)])

            out.append((path, no, cell("id"), cell("existing_column")))
    return out


def _int(text):
    return int(text) if text is not None and INTEGER.fullmatch(text) else None


@pytest.mark.parametrize("tables_dir", table_dirs())
def test_csv_jobs_match_python(spark, tables_dir):
    files = [(r.path, r.body) for r in spark.read.parquet(table_path(tables_dir, "csv_files")).collect()]
    rows = py_csv_rows(files)
    doubled = sorted(
        ((_int(i), _int(e), None if _int(e) is None else 2 * _int(e)) for _, _, i, e in rows), key=str
    )
    assert sorted((tuple(r) for r in csv_jobs.csv_double_job(spark, tables_dir).collect()), key=str) == doubled
    bad = sorted(
        (p, n, col, t) for p, n, i, e in rows for col, t in (("id", i), ("existing_column", e))
        if t is not None and t != "" and not INTEGER.fullmatch(t)
    )
    assert sorted(tuple(r) for r in csv_jobs.csv_bad_cells(spark, tables_dir).collect()) == bad
    counts = defaultdict(list)
    for _, _, i, e in rows:
        if _int(i) is not None:
            counts[_int(i)].append(_int(e))
    dup = sorted((k, len(v), len({x for x in v if x is not None})) for k, v in counts.items() if len(v) >= 2)
    assert sorted(tuple(r) for r in csv_jobs.csv_duplicate_ids(spark, tables_dir).collect()) == dup
    over = sorted((a, b, c) for a, b, c in doubled if c is not None and not -(2**31) <= c <= 2**31 - 1)
    assert sorted((tuple(r) for r in csv_jobs.csv_overflow_rows(spark, tables_dir).collect()), key=str) == sorted(over, key=str)
