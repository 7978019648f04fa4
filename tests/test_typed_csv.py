"""Typed CSV files: what is written comes back equal, and types follow from all cells."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ledgerflow.plans import csv_jobs
from ledgerflow.session import use_utc
from ledgerflow.sources import typed_csv
from tests.helpers import tables_folder


@pytest.mark.parametrize("break_lines", [False, True])
def test_rows_come_back_equal(spark, break_lines):
    use_utc(spark)
    texts = ["plain", " spaces  ", 'say "hi", twice', "a,b", '"', "'", "é\U0001f600", "12a", "\\", "\\n", None, "NaN", "x\ty"]
    texts += ["two\nlines", "one\r\nand \"more\"\n", "\n"] if break_lines else []
    time = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(n * 10**15 if n % 5 else None, n / 7 if n % 3 else None, text, time if n % 4 else None, -n, str(n)) for n, text in enumerate(texts)] * 3
    df = spark.createDataFrame(rows, "whole bigint, `a number` double, `text,\"x.y\"` string, at timestamp, same int, digits string")
    folder = tables_folder()
    typed_csv.write(df.repartition(4), f"{folder}/in")
    assert typed_csv.has_line_breaks(spark, f"{folder}/in") == break_lines
    back = csv_jobs.double_any_csv(spark, f"{folder}/in", "a number", f"{folder}/out")
    assert [kind for _, kind in back.dtypes] == ["bigint", "double", "string", "timestamp", "bigint", "bigint", "double"]
    expected = [(a, b, c, d, e, int(f), None if b is None else 2 * b) for a, b, c, d, e, f in rows]
    assert back.columns[:-1] == df.columns
    assert Counter(tuple(row) for row in back.collect()) == Counter(expected)


@pytest.mark.parametrize(
    "cells, kind",
    [
        (["1", "-2", ""], "bigint"),
        (["1", "2.5"], "double"),
        (["1", "1e3"], "double"),
        (["1", "9223372036854775808"], "string"),
        (["1", "x"], "string"),
        (["true"], "string"),
        (["2024-01-01"], "string"),
        (["2024-01-01 10:00", "2024-01-01T10:00:00.5Z"], "timestamp"),
        (["2024-01-01 10:00", "2024-02-30 10:00"], "string"),
        (["", None], "string"),
    ],
)
def test_a_type_follows_from_all_cells(spark, cells, kind):
    assert typed_csv.column_types(spark.createDataFrame([(cell,) for cell in cells], "c string")) == {"c": kind}


def test_files_with_another_header_fail(spark):
    folder = tables_folder()
    for name, header in (("a.csv", "x,y"), ("b.csv", "y,x")):
        with open(f"{folder}/{name}", "w") as file:
            file.write(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        typed_csv.read(spark, folder).collect()
