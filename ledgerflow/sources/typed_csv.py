"""Headered CSV of any layout: column types are found in the data, and texts come back as they were.

Cells follow the usual quoting: a quoted cell may hold commas, line breaks and doubled quotes.
An empty cell is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codec import INTEGER_LAYOUT, NUMBER_LAYOUT

_LAYOUT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_TIME = r"^\d{4,}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?\z"
_WRITTEN_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _reads_as(cell: Column) -> dict[str, Column]:
    """Each type with the test whether a cell is of it, the narrowest first."""
    return {
        "bigint": cell.rlike(INTEGER_LAYOUT) & cell.try_cast("bigint").isNotNull(),
        # A whole number that is too long for 64 bits would lose digits as a double.
        "double": cell.rlike(NUMBER_LAYOUT) & (~cell.rlike(INTEGER_LAYOUT) | cell.try_cast("bigint").isNotNull()),
        "timestamp": cell.rlike(_TIME) & cell.try_cast("timestamp").isNotNull(),
    }


def has_line_breaks(spark: SparkSession, folder: str) -> bool:
    """Whether any quoted cell spans lines: then some line has an odd number of quotes."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))
    return not spark.read.text(folder).where(quotes % 2 == 1).isEmpty()


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_types(cells: DataFrame) -> dict[str, str]:
    """The type of each column, by all its non-empty cells: whole numbers are ``bigint``, other numbers
    ``double``, dates with a time ``timestamp``, and anything else ``string``.  One pass over the data."""
    fits = []
    for name in cells.columns:
        cell = F.col(_quoted(name))
        fits += [F.coalesce(F.every(F.when(cell != "", test)), F.lit(False)) for test in _reads_as(cell).values()]
    answers = cells.agg(*(answer.alias(f"c{n}") for n, answer in enumerate(fits))).first()
    kinds = list(_reads_as(F.lit("")))
    found = {}
    for n, name in enumerate(cells.columns):
        own = answers[n * len(kinds) : (n + 1) * len(kinds)]
        found[name] = kinds[own.index(True)] if True in own else "string"
    return found


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a folder, which share one header, with every column typed.

    Files are split over tasks unless a cell holds a line break.  A file with another header fails the read.
    """
    reader = spark.read.options(**_LAYOUT, inferSchema=False)
    cells = reader.option("multiLine", has_line_breaks(spark, folder)).csv(folder)
    cells = reader.schema(cells.schema).option("enforceSchema", False).csv(folder)
    types = column_types(cells)
    return cells.select(*(F.when(F.col(_quoted(name)) != "", F.col(_quoted(name)).cast(kind)).alias(name) for name, kind in types.items()))


def write(rows: DataFrame, folder: str) -> None:
    """Headered CSV files that replace what the folder held and ``read`` gives back equal."""
    rows.write.mode("overwrite").options(**_LAYOUT, emptyValue="", timestampFormat=_WRITTEN_TIME).csv(folder)
