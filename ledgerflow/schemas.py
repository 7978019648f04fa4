"""Field declarations of the message payloads and of the tables the jobs write."""

from __future__ import annotations

from ledgerflow.functions.codec import NUMBER, STRING

# Invoice JSON objects, as published to the invoices topic.
INVOICE_FIELDS = {
    "invoice_id": STRING,
    "customer_id": STRING,
    "amount": NUMBER,
    "invoice_date": STRING,
    "due_date": STRING,
}
INVOICE_STRUCT = (
    "struct<invoice_id:string,customer_id:string,amount:double,invoice_date:string,due_date:string>"
)

# Trade JSON objects in the stand-in trades topic table; CreatedTime is text.
TRADE_FIELDS = {"CreatedTime": STRING, "Type": STRING, "Amount": NUMBER, "BrokerCode": STRING}

# Sensor JSON objects in the stand-in sensor topic table; the message key is the sensor id.
SENSOR_FIELDS = {"CreatedTime": STRING, "Reading": NUMBER}

# Records as a message-broker connector returns them.
TOPIC_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# A table standing in for a topic: text key and JSON text value.
STAND_IN_TOPIC_SCHEMA = "key string, value string"

BRONZE_SCHEMA = f"key string, value {INVOICE_STRUCT}, topic string, timestamp timestamp"
GOLD_TOTALS_SCHEMA = "customer_id string, total_amount double"
CSV_OUTPUT_SCHEMA = "id bigint, existing_column bigint, processed_column bigint"
