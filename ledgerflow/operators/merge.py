"""Keyed merge (upsert) of a source into a target, as relational operations.

``merge_rows`` is MERGE with "when matched then update set value = source value, when not
matched then insert": a full join keeps every target row (repeats included), matched rows
take the source values, and source rows matching no target row are added.  Each side is read
once, since a source may be costly to compute.  Keys match null-safely, so a null key updates
the null-key row instead of adding another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows updated from source on matching keys, plus unmatched source rows.

    The source must hold one row per key.  Columns are those of the target; the source
    supplies every non-key column of the target.
    """
    t = target.alias("t")
    s = source.withColumn("_matched", F.lit(True)).alias("s")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.coalesce(f"t.{c}", f"s.{c}").alias(c))
        else:
            cols.append(F.when(F.col("s._matched"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return t.join(s, _null_safe_on(t, s, keys), "full").select(*cols)
