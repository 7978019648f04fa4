"""Grouped totals: keyed sums, conditional totals, maxima and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codec import exact_sum


def keyed_total(df: DataFrame, keys: list[str | Column], measure: str, out: str = "total_amount") -> DataFrame:
    """All-time sum of ``measure`` per key; null keys form one group, null if no value.

    The sum is exact and order-independent (see ``exact_sum``); Spark aggregates partially
    on each partition before shuffling on the keys, so a hot key costs one row per task.
    """
    return df.groupBy(*keys).agg(exact_sum(measure).alias(out))


def conditional_totals(columns: dict[str, str]) -> list[Column]:
    """Sums of split measures in one pass: ``{output: input}``."""
    return [exact_sum(src).alias(dst) for dst, src in columns.items()]


def group_max(measure: str, out: str) -> Column:
    return F.max(measure).alias(out)


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def quantile_grid(measure: str) -> Column:
    """Approximate quantiles in steps of a hundredth: all that ``median_and_spread`` needs, in one pass."""
    return F.percentile_approx(measure, [i / 100 for i in range(101)], 10000)


def median_and_spread(grid: str) -> list[Column]:
    """``median`` and ``mad``, the median distance from it, from a ``quantile_grid``."""
    middle = F.col(grid)[50]
    distances = F.array_sort(F.transform(grid, lambda quantile: F.abs(quantile - middle)))
    return [middle.alias("median"), distances[50].alias("mad")]


def robust_score(measure: str) -> Column:
    """How many deviations a value lies from ``median``, where 1.4826 times ``mad`` counts as one.

    Without any spread, every value but the median itself is infinitely far.
    """
    distance = F.abs(F.col(measure) - F.col("median"))
    return F.when(F.col("mad") > 0, distance / (F.lit(1.4826) * F.col("mad"))).when(distance > 0, float("inf")).otherwise(0.0)
