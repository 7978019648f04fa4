"""Running a plain function on every text of a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Texts turned into Python objects at a time.
ROWS_AT_ONCE = 500


def columns_of(docs: DataFrame, *without: str) -> list[Column]:
    """All columns of ``docs`` but those given, also if their names hold dots or quotes."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name not in without]


def per_text(
    docs: DataFrame, make: Callable[[], Callable[..., tuple]], fields: str, id_col: str = "doc_id", text_col: str = "text", *more: str
) -> DataFrame:
    """One row for each row of ``docs``: its id, then what the function made by ``make`` returns.

    ``make`` runs once in each task, so that tables and caches are built there once.  The
    function gets the whole text as UTF-8 bytes, or ``b""`` for null.  ``fields`` gives the
    names and types of what it returns, as in ``"n long, kind string"``.  The columns ``more``
    are passed on to the function; others are not read.
    """
    results = _parse_datatype_string(fields)
    assert isinstance(results, StructType)
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *results])
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"), *more)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts, *others = (column.to_pylist() for column in part.columns[1:])
                rows = [work(text or b"", *values) for text, *values in zip(texts, *others)]
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), list(arrow_schema)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow_schema[0].type), *columns], schema=arrow_schema)

    return source.mapInArrow(run, schema)
