"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd

# Sums and means are exact (order-independent), so results must match bit for bit.
REL_TOL = 0.0


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)) or hasattr(v, "item"):
        if hasattr(v, "item"):
            v = v.item()
            if isinstance(v, bool):
                return v
        f = float(v)
        return None if math.isnan(f) else f
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    clean = df.astype(object).where(pd.notna(df), None)
    return [tuple(_norm(v) for v in rec) for rec in clean.itertuples(index=False)]


def _sort_key(row):
    return tuple(
        (x is None, "f" if isinstance(x, float) else str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x))
        for x in row
    )


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return a == b if REL_TOL == 0.0 else math.isclose(a, b, rel_tol=REL_TOL)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _rows(got), _rows(expected)
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    bad = [(a, b) for a, b in zip(g, e) if not all(_same(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:5]
