"""Very large amounts, customers with few invoices, odd but valid JSON, and outliers, on made-up rows."""

import datetime as dt
import json

import pytest

from ledgerflow.functions.codec import decode_json, exact_sum
from ledgerflow.plans import invoice_topic, sensors, topic_admin
from ledgerflow.schemas import STAND_IN_TOPIC_SCHEMA, TOPIC_RECORD_SCHEMA
from ledgerflow.sources.topics import in_key_order
from tests.helpers import tables_folder, write_table

START = dt.datetime(2024, 1, 1)


def _records(bodies, partition=0):
    """Topic records with these JSON texts, each of them archived twice."""
    rows = [
        (b"k", body.encode(), "invoices", partition, offset, START + dt.timedelta(minutes=offset), 0)
        for offset, body in enumerate(bodies)
    ]
    return rows * 2


def _invoice_tables(spark, invoices):
    folder = tables_folder()
    bodies = [json.dumps({"invoice_id": f"i{n}", "customer_id": c, "amount": a}) for n, (c, a) in enumerate(invoices)]
    write_table(spark, folder, "invoice_records", _records(bodies), TOPIC_RECORD_SCHEMA)
    return folder


def test_large_amounts_stay_in_rankings_and_running_totals(spark):
    folder = _invoice_tables(spark, [("a", 5e20), ("b", 3e20), ("a", 1.5), ("c", 2.0), ("b", 1e30), ("d", 0.1), ("d", 0.2)])
    top = [(r.customer_id, r.total_amount) for r in invoice_topic.top_customers(spark, folder).orderBy("rank").collect()]
    assert top == [("b", 1e30 + 3e20), ("a", 5e20), ("c", 2.0), ("d", 0.3)]
    running = invoice_topic.customer_running_total(spark, folder).orderBy("offset").collect()
    assert [r.running_total for r in running] == [5e20, 3e20, 5e20, 2.0, 1e30 + 3e20, 0.1, 0.3]


@pytest.mark.parametrize("values, total", [([1e21, 0.5, -1e21], 0.5), ([9e19, 9e19], 1.8e20), ([0.1] * 10, 1.0), ([1e300, 1.0], 1e300)])
def test_sums_are_exact_at_any_size(spark, values, total):
    assert spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum("x")).first()[0] == total


def test_customers_with_few_invoices_are_scored(spark):
    usual = [(f"c{n % 5}", 100.0 + n % 7) for n in range(100)]
    folder = _invoice_tables(spark, [*usual, ("c1", 5000.0), ("new", 9000.0), ("new", 101.0)])
    found = invoice_topic.invoice_amount_anomaly(spark, folder).collect()
    assert sorted((r.customer_id, r.amount) for r in found) == [("c1", 5000.0), ("new", 9000.0)]


def test_sensor_outliers_are_found(spark):
    rows = [("s", 20.0 + n % 5) for n in range(60)] + [("s", 90.0), ("s", -9999.0)]
    messages = [(k, json.dumps({"CreatedTime": "2024-01-01 10:00:00", "Reading": r}), 1) for k, r in rows]
    folder = tables_folder()
    write_table(spark, folder, "sensor_messages", messages, STAND_IN_TOPIC_SCHEMA + ", load_id bigint")
    scored = sensors.sensor_anomaly_model(spark, folder)
    assert scored.count() == len(rows)
    assert sorted(r.Reading for r in scored.where("anomaly").collect()) == [-9999.0, 90.0]


def test_sensors_with_like_profiles_share_a_cluster(spark):
    rows = [(f"s{s}", f"2024-01-01 {h:02}:00:00", 100.0 * (s % 4) + h + s / 100) for s in range(16) for h in range(24)]
    messages = [(s, json.dumps({"CreatedTime": t, "Reading": r}), 1) for s, t, r in rows]
    folder = tables_folder()
    write_table(spark, folder, "sensor_messages", messages, STAND_IN_TOPIC_SCHEMA + ", load_id bigint")
    clusters = {}
    for row in sensors.sensor_profile_clusters(spark, folder).collect():
        clusters.setdefault(int(row.ID[1:]) % 4, set()).add(row.cluster)
    assert sorted(clusters.values(), key=min) == [{0}, {1}, {2}, {3}]


def test_last_of_repeated_json_names_counts(spark):
    texts = spark.createDataFrame([('\n\t{"a": 1, "a": 2}',), ('{"a": 3}',), ('{"a": 4',)], "t string")
    found = decode_json(texts, "t", {"a": "number"}, "v").select("v.a").collect()
    assert [r.a for r in found] == [2.0, 3.0, None]


def test_gaps_of_a_log_that_spans_several_tasks(spark):
    offsets = [(t, p, o) for t in ("x", "y") for p in (0, 1) for o in range(200) if o % 50 not in (7, 8) or t == "y"]
    found = topic_admin.offset_gaps(spark.createDataFrame(offsets * 2, "topic string, partition int, offset bigint"))
    assert sorted(map(tuple, found.collect())) == [("x", p, s, s + 1, 2) for p in (0, 1) for s in (7, 57, 107, 157)]


def test_messages_with_one_key_are_sent_in_order(spark):
    messages = spark.range(1000).selectExpr("cast(id % 7 as string) key", "cast(id as string) value", "1000 - id at")
    tasks = in_key_order(messages.repartition(5), ["at"]).selectExpr("key", "at", "spark_partition_id() task").collect()
    for key in {r.key for r in tasks}:
        mine = [r for r in tasks if r.key == key]
        assert len({r.task for r in mine}) == 1 and [r.at for r in mine] == sorted(r.at for r in mine)
