"""Numeric CSV jobs: double a column, audit headers, count rows, find bad or risky values.

Input is a table of whole files ``(path, body)``, as ``sources.csv_files.read_whole_files``
returns for a folder of CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.projection import cannot_scale, scale_column
from ledgerflow.schemas import CSV_OUTPUT_SCHEMA
from ledgerflow.session import run_dir, table_path, use_utc
from ledgerflow.sources import csv_files, typed_csv

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "csv_files")).select("path", "body")


def doubled_rows(files: DataFrame) -> DataFrame:
    """``id, existing_column, processed_column = 2 × existing_column`` per data line."""
    return _doubled(csv_files.numeric_rows(files))


def _doubled(rows: DataFrame) -> DataFrame:
    return scale_column(rows.select("id", "existing_column"), "existing_column", "processed_column", 2)


def write_csv(df: DataFrame, folder: str) -> None:
    """Headered CSV replacing whatever the folder held."""
    df.write.mode("overwrite").option("header", True).csv(folder)


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by ``write_csv`` back with its declared types."""
    return (
        spark.read.schema(CSV_OUTPUT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(folder)
    )


def double_csv_files(spark: SparkSession, files: DataFrame, output_folder: str) -> DataFrame:
    """Transform CSV files, write the result as headered CSV and return it read back."""
    write_csv(doubled_rows(files), output_folder)
    return read_output(spark, output_folder)


def csv_double_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double ``existing_column`` of every CSV file, write it out, read it back."""
    use_utc(spark)
    out = run_dir(spark, "csv-double") + "/output"
    return double_csv_files(spark, _files(spark, tables_dir), out)


def csv_double_folder(spark: SparkSession, input_glob: str, output_folder: str) -> DataFrame:
    """The doubling job over a folder of CSV files of any size, each with its own header."""
    write_csv(_doubled(csv_files.numeric_lines(csv_files.read_lines(spark, input_glob))), output_folder)
    return read_output(spark, output_folder)


def double_any_csv(spark: SparkSession, folder: str, column: str, output_folder: str) -> DataFrame:
    """The doubling job for files of any layout: every column is kept and typed by its data, and
    ``processed_column`` is added.  The result is written as headered CSV and read back."""
    use_utc(spark)
    typed_csv.write(scale_column(typed_csv.read(spark, folder), column, "processed_column", 2), output_folder)
    return typed_csv.read(spark, output_folder)


def bad_cells(files: DataFrame) -> DataFrame:
    """Cells of ``id`` or ``existing_column`` that are non-empty and not whole integers."""
    cells = csv_files.data_cells(csv_files.split_lines(files))
    long = cells.select(
        "path",
        "line_no",
        F.explode(
            F.array(
                F.struct(F.lit("id").alias("column"), F.col("id").alias("text")),
                F.struct(F.lit("existing_column").alias("column"), F.col("existing_column").alias("text")),
            )
        ).alias("c"),
    ).select("path", "line_no", "c.column", "c.text")
    return long.where(
        F.col("text").isNotNull() & (F.col("text") != "") & ~F.col("text").rlike(r"^[+-]?[0-9]+$")
    )


def csv_bad_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of non-integer cells, written beside the transformed output."""
    folder = run_dir(spark, "csv-bad-cells")
    files = _files(spark, tables_dir)
    bad_cells(files).write.mode("overwrite").parquet(folder + "/quarantine")
    write_csv(doubled_rows(files), folder + "/output")
    return spark.read.parquet(folder + "/quarantine")


def _data_line_count():
    """Non-blank lines after the header of the file in the current row (no shuffle)."""
    lines = F.slice(F.split("body", "\n"), 2, 1 << 30)
    return F.size(F.filter(lines, lambda x: F.trim(F.regexp_replace(x, "\r$", "")) != "")).cast("bigint")


def header_audit(files: DataFrame) -> DataFrame:
    """Classify each file's header line and count its non-blank data lines."""
    header = F.regexp_replace(F.substring_index("body", "\n", 1), "\r$", "")
    names = F.transform(F.split(header, ","), lambda x: F.lower(F.trim(x)))
    has_both = F.array_contains(names, "id") & F.array_contains(names, "existing_column")
    kind = (
        F.when(~has_both, "missing")
        .when(header == "id,existing_column", "standard")
        .when(names == F.array(F.lit("id"), F.lit("existing_column")), "renamed")
        .when(names == F.array(F.lit("existing_column"), F.lit("id")), "reordered")
        .otherwise("extra_columns")
    )
    return files.select("path", kind.alias("kind"), _data_line_count().alias("data_lines"))


def csv_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_audit(_files(spark, tables_dir))


def row_counts(files: DataFrame) -> DataFrame:
    """Data rows per file plus one row (path null) with the sum over all files.

    Each file is counted where it is read; only one small row per file is shuffled.
    """
    per_file = files.select("path", _data_line_count().alias("rows"))
    return (
        per_file.rollup("path")
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.grouping_id().alias("_g"))
        .where(F.col("path").isNotNull() | (F.col("_g") == 1))
        .select("path", "rows")
    )


def csv_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_counts(_files(spark, tables_dir))


def overflow_rows(files: DataFrame) -> DataFrame:
    """Rows whose doubled value leaves the 32-bit integer range; null if it does not even fit 64 bits."""
    rows = doubled_rows(files)
    p = F.col("processed_column")
    return rows.where((p < INT32_MIN) | (p > INT32_MAX) | cannot_scale("existing_column", "processed_column"))


def csv_overflow_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overflow_rows(_files(spark, tables_dir))


def duplicate_ids(files: DataFrame) -> DataFrame:
    """Ids on two or more data lines, with how many lines and distinct values they carry."""
    rows = csv_files.numeric_rows(files).where(F.col("id").isNotNull())
    return (
        rows.groupBy("id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("existing_column").alias("distinct_values"))
        .where(F.col("lines") >= 2)
    )


def csv_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_ids(_files(spark, tables_dir))
