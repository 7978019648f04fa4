"""Joining rows to facts about their key when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are dealt over at most.
PARTS = 32


def spread_join(rows: DataFrame, facts: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """``rows`` joined to ``facts``, a table with one row for each ``key``, without one task for a frequent key.

    The rows of a key are dealt over ``parts`` by a hash of all their columns, and each fact goes to
    every part.  A later aggregate by the key then starts within the parts.  Equal rows stay
    together.  Rows with a null key, or one without facts, drop out.
    """
    part = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)), F.lit(parts))
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return rows.withColumn("_part", part).join(copies, [key, "_part"]).drop("_part")
