"""Which fields messages really have: misspelt, mistyped and unknown ones show by their share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import OBJECT_START, allow_repeated_names, bytes_to_text, parse_single_json
from ledgerflow.session import table_path, use_utc

#: How the types of parsed values begin, with the names of the JSON types.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def _json_type(value: Column) -> Column:
    parsed = F.schema_of_variant(value)
    return reduce(lambda rest, kind: F.when(parsed.startswith(kind), _JSON_TYPES[kind]).otherwise(rest), _JSON_TYPES, F.lit("number"))


def message_fields(messages: DataFrame, text: str = "value", *keys: str) -> DataFrame:
    """``fields``: the name and JSON type of every field of each message that is one JSON object.

    Other messages are left out.  Of a name repeated in one object the last value counts.  With
    ``keys``, rows that agree in these columns are copies of one message; only the fields are
    compared and shuffled to remove them.
    """
    allow_repeated_names(messages.sparkSession)
    parsed = messages.where(F.col(text).rlike(OBJECT_START)).select(*keys, parse_single_json(text).alias("parsed"))
    members = F.map_entries(F.try_variant_get("parsed", "$", "map<string,variant>"))
    named = F.transform(members, lambda member: F.struct(member["key"].alias("field"), _json_type(member["value"]).alias("type")))
    found = parsed.select(*keys, named.alias("fields")).where("fields is not null")
    return found.distinct().select("fields") if keys else found


def field_inventory(fields: DataFrame) -> DataFrame:
    """``field``, ``type``, the number of ``messages`` that have both, and their ``share`` of all messages."""
    # A field without a name stands for the message itself, so that one pass counts both.
    message = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    counts = fields.select(F.inline(F.concat(message, "fields"))).groupBy("field", "type").agg(F.count("*").alias("messages"))
    total = counts.where("field is null").select(F.col("messages").alias("total"))
    return counts.where("field is not null").join(F.broadcast(total)).select("field", "type", "messages", (F.col("messages") / F.col("total")).alias("share"))


def message_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of invoice, trade and sensor messages with its JSON types and how often they occur."""
    use_utc(spark)
    sources = {"invoice_records": ("topic", "partition", "offset"), "trade_messages": (), "sensor_messages": ()}
    found = []
    for source, keys in sources.items():
        messages = spark.read.parquet(table_path(tables_dir, source)).select(*keys, bytes_to_text("value").alias("value"))
        found.append(field_inventory(message_fields(messages, "value", *keys)).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.union, found)
