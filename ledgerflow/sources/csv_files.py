"""Headered numeric CSV files: whole-file reading and header-aware parsing.

Files may disagree on their headers (reordered, renamed in case or spacing, extra columns),
so each file's header is read with its own body and columns are matched by name, never by
position.  A table of whole files is spread by file, and a folder by parts of files; no file is
read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import is_whole_integer

# A comma outside double quotes: standard CSV quoting.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# The columns of a numeric CSV file.
NUMERIC_COLUMNS = ("id", "existing_column")


def read_whole_files(spark: SparkSession, glob: str) -> DataFrame:
    """Every file matching ``glob`` as one row ``(path, body)``."""
    return spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def clean_cell(c: Column) -> Column:
    """A CSV cell trimmed, then unquoted (outer quotes removed, doubled quotes undone)."""
    t = F.trim(c)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, F.replace(F.substring(t, 2, F.length(t) - 2), F.lit('""'), F.lit('"'))).otherwise(t)


def _header_names(line: Column) -> Column:
    """The column names in a header line: trimmed, unquoted, lower-cased."""
    return F.transform(F.split(F.regexp_replace(line, "\r$", ""), _FIELD_SEPARATOR), lambda x: F.lower(clean_cell(x)))


def split_lines(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """One row per line: ``path, line_no`` (1 is the header), ``text`` without its line end,
    and the file's header names (trimmed, unquoted, lower-cased)."""
    # The names are taken first, so that the lines do not each carry the whole file along.
    headed = files.select(
        F.col(path).alias("path"),
        _header_names(F.substring_index(F.col(body), "\n", 1)).alias("header_names"),
        F.split(F.col(body), "\n").alias("lines"),
    )
    return headed.select("path", "header_names", F.posexplode("lines").alias("pos", "raw")).select(
        "path",
        "header_names",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("raw", "\r$", "").alias("text"),
    )


def read_lines(spark: SparkSession, glob: str) -> DataFrame:
    """The lines of every file matching ``glob``, as ``split_lines`` gives them, but with large files
    split over tasks.  ``line_no`` is 1 for the header; other lines have any larger number of their own."""
    lines = spark.read.option("lineSep", "\n").text(glob).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    first = lines.where(F.col("start") == 0).groupBy("path").agg(F.min(F.struct("place", "value")).alias("first"))
    headers = first.select("path", F.col("first.place").alias("header_place"), _header_names(F.col("first.value")).alias("header_names"))
    return lines.join(F.broadcast(headers), "path").select(
        "path",
        "header_names",
        F.when(F.col("place") == F.col("header_place"), 1).otherwise(F.col("place") + 2).alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("text"),
    )


def data_cells(lines: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Non-blank data lines with the raw (cleaned) text of each named column, or null when
    the file's header lacks the column or the line is short."""
    cells = F.split(F.col("text"), _FIELD_SEPARATOR)
    out = [F.col("path"), F.col("line_no")]
    for name in columns:
        idx = F.array_position(F.col("header_names"), name).cast("int")
        out.append(F.when(idx > 0, clean_cell(F.try_element_at(cells, idx))).alias(name))
    return lines.where((F.col("line_no") > 1) & (F.trim(F.col("text")) != "")).select(*out)


def integer_or_null(c: Column) -> Column:
    """A cleaned cell as a 64-bit integer; empty or non-integer text is null."""
    return F.when(is_whole_integer(c), c.try_cast("bigint"))


def numeric_rows(files: DataFrame) -> DataFrame:
    """``(path, line_no, id, existing_column)`` for every data line of every file, repeats kept."""
    return numeric_lines(split_lines(files))


def numeric_lines(lines: DataFrame) -> DataFrame:
    """``numeric_rows`` of files that are already split into lines."""
    return data_cells(lines).select(
        "path",
        "line_no",
        integer_or_null(F.col("id")).alias("id"),
        integer_or_null(F.col("existing_column")).alias("existing_column"),
    )


def read_headered_csv(spark: SparkSession, glob: str, schema: str) -> DataFrame:
    """Files that all share one header, read with Spark's splittable CSV reader.

    Columns are checked against each file's header by name (a reordered or renamed header
    fails the read instead of being read by position).  Use ``read_lines`` with
    ``numeric_lines`` when headers differ between files.
    """
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(glob)
