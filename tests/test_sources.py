"""Readers of files and topics: CSV folders, JSON array files, Kafka options, folder topics."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.plans import csv_jobs
from ledgerflow.sources import csv_files, json_files
from ledgerflow.sources.topics import KafkaConnection, decode_envelope, publish, read_topic


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_csv_folder_with_disagreeing_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    _write(folder, "one.csv", "id,existing_column\n1,10\n2,20\n")
    _write(folder, "two.csv", "existing_column,id\r\n30,3\r\n")
    out = tempfile.mkdtemp(prefix="csv-out-", dir="/tmp") + "/doubled"
    got = csv_jobs.csv_double_folder(spark, folder + "/*.csv", out)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 10, 20), (2, 20, 40), (3, 30, 60)]


def test_large_csv_files_are_split_and_keep_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    n = 60_000
    _write(folder, "one.csv", "id,existing_column\n" + "".join(f"{i},{i % 7}\n" for i in range(n)))
    _write(folder, "two.csv", " Existing_Column ,note,ID\r\n" + "".join(f'{i % 5},"a,b",{n + i}\r\n' for i in range(n)) + "existing_column,note,id\r\n")
    expected = [(i, i % 7, 2 * (i % 7)) for i in range(n)] + [(n + i, i % 5, 2 * (i % 5)) for i in range(n)]
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert csv_files.read_lines(spark, folder + "/*.csv").rdd.getNumPartitions() > 8
        got = csv_jobs.csv_double_folder(spark, folder + "/*.csv", folder + "/doubled").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    assert sorted(tuple(r) for r in got if r.id is not None) == expected
    assert [tuple(r) for r in got if r.id is None] == [(None, None, None)]  # a data line that looks like a header


def test_lines_of_a_whole_file_do_not_carry_the_file(spark):
    body = "id,existing_column\n" + "".join(f"{i},{i % 7}\n" for i in range(60_000))
    rows = csv_files.numeric_rows(spark.createDataFrame([("one.csv", body)], "path string, body string"))
    assert rows.agg(F.count("*"), F.sum("id"), F.max("line_no")).first()[:] == (60_000, 60_000 * 59_999 // 2, 60_001)


def test_headered_csv_reader_refuses_reordered_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    _write(folder, "one.csv", "id,existing_column\n1,10\n")
    rows = csv_files.read_headered_csv(spark, folder + "/*.csv", "id bigint, existing_column bigint").collect()
    assert [tuple(r) for r in rows] == [(1, 10)]
    _write(folder, "two.csv", "existing_column,id\n30,3\n")
    try:
        csv_files.read_headered_csv(spark, folder + "/*.csv", "id bigint, existing_column bigint").collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_json_array_files_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    # Made-up invoice files: one valid, one with a trailing comma.
    _write(folder, "a.json", '[{"invoice_id": "1", "customer_id": "c", "amount": 2.5}]')
    _write(folder, "b.json", '[{"invoice_id": "2", "customer_id": "c", "amount": 1},]')
    files = json_files.read_json_array_files(spark, folder + "/*.json")
    checked = json_files.parse_invoice_files(files)
    status = {os.path.basename(r.file_name): (r.status, r.invoices) for r in checked.collect()}
    assert status == {"a.json": ("valid", 1), "b.json": ("invalid", None)}


def test_kafka_options_escape_credentials():
    # Made-up credentials containing quote and backslash characters.
    opts = KafkaConnection("broker:9093", 'us"er', "pa\\ss").options()
    assert opts["kafka.bootstrap.servers"] == "broker:9093"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert 'username="us\\"er"' in opts["kafka.sasl.jaas.config"]
    assert 'password="pa\\\\ss"' in opts["kafka.sasl.jaas.config"]
    assert "pa\\ss" not in repr(KafkaConnection("b", "u", "pa\\ss"))
    assert KafkaConnection("b").options() == {"kafka.bootstrap.servers": "b"}


def test_folder_topic_keeps_keys_together_and_offsets_increasing(spark):
    topic = tempfile.mkdtemp(prefix="topic-", dir="/tmp") + "/t"
    msgs = spark.createDataFrame(
        [(f"k{i % 5}", f'{{"invoice_id": "{i}", "amount": {i}}}', i) for i in range(200)], "key string, value string, n int"
    )
    publish(msgs.select("key", "value", "n"), topic, "invoices", partitions=4, order_by=["n"])
    publish(msgs.select("key", "value", "n"), topic, "invoices", partitions=4, order_by=["n"])
    records = read_topic(spark, topic, "invoices")
    assert records.count() == 400
    per_key = records.groupBy("key").agg(F.count_distinct("partition").alias("p")).collect()
    assert all(r.p == 1 for r in per_key)
    decoded = decode_envelope(records).select("key", "offset", F.col("value.invoice_id").cast("int").alias("i"))
    rows = decoded.orderBy("offset").collect()
    for key in {r.key for r in rows}:
        ids = [r.i for r in rows if r.key == key]
        assert ids == sorted(ids[: len(ids) // 2]) + sorted(ids[len(ids) // 2:])
