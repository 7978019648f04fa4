"""Landed JSON files that each hold one array of invoice objects.

A file is valid when its whole body is a JSON array of objects whose invoice fields have
the declared JSON types; names match ignoring case and other fields are ignored.  Parsing
runs per file on the executors (``try_parse_json``), never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codec import NUMBER, allow_repeated_names, parse_single_json
from ledgerflow.schemas import INVOICE_FIELDS

_ALLOWED = {"string": ("STRING", "VOID")}
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*|VOID)$"


def _matches(obj: Column, name: str) -> Column:
    """Values of the object's members whose name equals ``name`` ignoring case."""
    return F.map_values(F.map_filter(obj, lambda k, v: F.lower(k) == F.lit(name)))


def _type_ok(v: Column, kind: str) -> Column:
    t = F.schema_of_variant(v)
    return t.rlike(_NUMBER) if kind == NUMBER else t.isin(*_ALLOWED["string"])


def _type_check(kind: str):
    return lambda v: _type_ok(v, kind)


def parse_invoice_files(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``objects`` (array of member maps, null when invalid), ``status``, ``invoices`` and
    ``incomplete`` (objects lacking one of the five fields) to each file row."""
    allow_repeated_names(files.sparkSession)
    staged = files.withColumn("_array", F.try_variant_get(parse_single_json(F.col(body)), "$", "array<variant>"))
    staged = staged.withColumn(
        "_objects", F.transform("_array", lambda e: F.try_variant_get(e, "$", "map<string,variant>"))
    )
    array, objects = F.col("_array"), F.col("_objects")

    def object_ok(o: Column) -> Column:
        checks = [F.forall(_matches(o, f), _type_check(k)) for f, k in INVOICE_FIELDS.items()]
        ok = o.isNotNull()
        for c in checks:
            ok = ok & c
        return ok

    valid = F.coalesce(array.isNotNull() & F.forall(objects, object_ok), F.lit(False))

    def lacks_field(o: Column) -> Column:
        lacks = F.lit(False)
        for f in INVOICE_FIELDS:
            lacks = lacks | (F.size(_matches(o, f)) == 0)
        return lacks

    return staged.withColumn("_valid", valid).drop("_array").select(
        "*",
        F.when(F.col("_valid"), "valid").otherwise("invalid").alias("status"),
        F.when(F.col("_valid"), F.size("_objects")).cast("bigint").alias("invoices"),
        F.when(F.col("_valid"), F.size(F.filter("_objects", lacks_field))).cast("bigint").alias("incomplete"),
    ).withColumn("objects", F.when(F.col("_valid"), F.col("_objects"))).drop("_objects", "_valid")


def invoice_objects(parsed_files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per object of the valid files: the five fields typed (null when absent or
    JSON null), plus the ``keep`` columns of the file."""
    keep = keep or []
    rows = parsed_files.where(F.col("status") == "valid").select(*keep, F.explode("objects").alias("o"))
    cols = []
    for f, kind in INVOICE_FIELDS.items():
        v = F.try_element_at(_matches(F.col("o"), f), F.lit(1))
        cols.append(F.try_variant_get(v, "$", "double" if kind == NUMBER else "string").alias(f))
    return rows.select(*keep, *cols)


def read_json_array_files(spark, glob: str) -> DataFrame:
    """Landed JSON files as ``(file_name, received_at, body)`` rows, one per file, with the
    file's modification time as its landing time; parse them with ``parse_invoice_files``."""
    return spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
