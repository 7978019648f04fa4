"""Event-time watermarks replayed over loads.

A stream that reads a table one load per micro-batch sets, for each batch, a watermark of
"largest event time of all earlier batches minus the delay"; a row then counts for a window
only while the window ends after that watermark.  ``with_watermark_in_force`` computes that
watermark for every row in one batch job: one small aggregate per load and a running
maximum over the loads, joined back on the load id.  It gives the same result as the
stream without running thousands of sequential micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def watermarks(newest: DataFrame, load: str, event_time: str, delay: str, out: str = "watermark") -> DataFrame:
    """The watermark in force for each load, from the largest event time of every load."""
    earlier = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    per_load = newest.groupBy(load).agg(F.max(event_time).alias("_max"))
    return per_load.select(load, (F.max("_max").over(earlier) - F.expr(f"INTERVAL {delay}")).alias(out))


def with_watermark_in_force(df: DataFrame, load: str, event_time: str, delay: str, out: str = "watermark") -> DataFrame:
    """Add the watermark in force when each row's load was processed (null for the first
    load, or while no earlier load had a timed row)."""
    per_load = df.groupBy(load).agg(F.max(event_time).alias("_newest"))
    return df.join(watermarks(per_load, load, "_newest", delay, out), load, "left")


def counts_for_window(window_end: str, watermark: str):
    """A row counts for a window while the window ends after the watermark in force."""
    return F.col(watermark).isNull() | (F.col(window_end) > F.col(watermark))
