"""Writing small made-up tables into a folder laid out like the input tables."""

from __future__ import annotations

import os
import tempfile


def tables_folder() -> str:
    return tempfile.mkdtemp(prefix="tables-", dir="/tmp")


def write_table(spark, folder: str, name: str, rows, schema: str) -> None:
    """A table ``{folder}/{name}.parquet`` (a folder of Parquet files) holding ``rows``."""
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
