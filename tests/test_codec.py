"""Column codecs: strict JSON fields, UTF-8 keys, strict times and dates, exact sums."""

import datetime

from pyspark.sql import functions as F

from ledgerflow.functions.codec import (
    bytes_to_text,
    exact_sum,
    is_json_object,
    json_object,
    parse_strict_date,
    parse_strict_timestamp,
)
from ledgerflow.schemas import INVOICE_FIELDS


def test_json_object_types_and_shapes(spark):
    # Made-up message bodies covering each decoding rule.
    bodies = [
        ('{"invoice_id": "A", "amount": 12.5}', ("A", 12.5)),
        ('{"invoice_id": "A", "amount": "12.5"}', ("A", None)),  # quoted number is not a number
        ('{"invoice_id": 123, "amount": 7}', (None, 7.0)),  # number is not text
        ('{"Amount": 5, "invoice_id": "B"}', ("B", None)),  # names are case-sensitive
        ('{"invoice_id": "A", "amount": 1.0', (None, None)),  # truncated
        ("[1, 2]", (None, None)),
        ("42", (None, None)),
        ("  ", (None, None)),
    ]
    df = spark.createDataFrame([(b,) for b, _ in bodies], "v string")
    got = df.select(json_object("v", INVOICE_FIELDS).alias("j")).collect()
    for (body, (iid, amt)), row in zip(bodies, got):
        assert row.j is not None, body
        assert (row.j.invoice_id, row.j.amount) == (iid, amt), body


def test_json_object_null_and_empty_give_null(spark):
    df = spark.createDataFrame([(None,), ("",)], "v string")
    assert [r.j for r in df.select(json_object("v", INVOICE_FIELDS).alias("j")).collect()] == [None, None]


def test_is_json_object(spark):
    df = spark.createDataFrame([('{"a": 1}',), ("[1]",), ("{bad",), (None,)], "v string")
    assert [r.o for r in df.select(is_json_object("v").alias("o")).collect()] == [True, False, False, False]


def test_invalid_utf8_becomes_replacement_character(spark):
    df = spark.createDataFrame([(bytearray(b"A\xffB"),), (None,)], "k binary")
    assert [r.t for r in df.select(bytes_to_text("k").alias("t")).collect()] == ["A�B", None]


def test_strict_timestamp(spark):
    texts = ["2026-03-02 10:11:12", "2026-02-30 10:00:00", "2026-03-02 25:61:00", "2026-03-02T10:11:12Z",
             "02/03/2026 10:11", "2026-03-02 10:11:12.5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_strict_timestamp("t").alias("x")).collect()]
    assert got == [datetime.datetime(2026, 3, 2, 10, 11, 12)] + [None] * 7


def test_strict_date(spark):
    df = spark.createDataFrame([("2026-02-28",), ("2026-02-30",), ("28/02/2026",), ("",)], "t string")
    got = [r.x for r in df.select(parse_strict_date("t").alias("x")).collect()]
    assert got == [datetime.date(2026, 2, 28), None, None, None]


def test_exact_sum_does_not_depend_on_order(spark):
    values = [0.1] * 10 + [1e15, -1e15, 3.3]
    a = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    b = spark.createDataFrame([(v,) for v in reversed(values)], "x double").coalesce(1)
    sa = a.agg(exact_sum("x").alias("s")).first().s
    sb = b.agg(exact_sum("x").alias("s")).first().s
    assert sa == sb == 4.3


def test_exact_sum_all_null_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert df.agg(exact_sum("x").alias("s")).first().s is None
    assert spark.range(1).select(F.lit(1)).count() == 1


def test_trailing_text_after_a_value_is_not_json(spark):
    # Made-up bodies: one value, then stray text.
    df = spark.createDataFrame([('{"a": 1} x',), ("[1]]",), ('{"a": 1}, 0',), ('  {"a": 1}  ',)], "v string")
    assert [r.o for r in df.select(is_json_object("v").alias("o")).collect()] == [False, False, False, True]


def test_white_space_around_values(spark):
    row = spark.createDataFrame([('\n\t{"a": 1}', "2026-01-02\n")], "body string, day string").select(
        json_object("body", {"a": "number"}).alias("body"), parse_strict_date("day").alias("day")
    ).first()
    assert row.body.a == 1.0 and row.day is None
