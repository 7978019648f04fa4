"""Row-wise projections: scaling a column, splitting a measure by category, flattening."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scale_column(df: DataFrame, source: str, target: str, factor: int = 2) -> DataFrame:
    """Add ``target = source × factor``, keeping every other column.

    Integers are widened to 64 bits first so that values near the 32-bit limit scale exactly.
    Null stays null, and so does a value whose multiple does not fit 64 bits: ``cannot_scale``
    tells these apart.
    """
    src = F.col(source)
    if dict(df.dtypes)[source] in ("tinyint", "smallint", "int"):
        src = src.cast("bigint")
    return df.withColumn(target, F.try_multiply(src, F.lit(factor)))


def cannot_scale(source: str, target: str) -> Column:
    """Whether ``scale_column`` left the target null because the multiple is too large."""
    return F.col(source).isNotNull() & F.col(target).isNull()


def split_measure(category: Column | str, measure: Column | str, values: Mapping[str, str]) -> list[Column]:
    """One column per category value: the measure when the category equals it exactly, else 0.

    A matching row with a null measure gives null, so a sum over such rows is null only when
    every row of the group matched with a null measure.
    """
    cat = F.col(category) if isinstance(category, str) else category
    m = F.col(measure) if isinstance(measure, str) else measure
    return [F.when(cat == F.lit(v), m).otherwise(F.lit(0.0)).alias(name) for name, v in values.items()]


def flatten(df: DataFrame, struct_col: str, key_alias: str | None = None, key_col: str = "key") -> DataFrame:
    """Lift the fields of a struct column to top-level columns; optionally keep the key renamed."""
    cols = [F.col(key_col).alias(key_alias)] if key_alias else []
    return df.select(*cols, f"{struct_col}.*")
