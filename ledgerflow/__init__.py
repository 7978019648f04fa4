"""ledgerflow: batch and streaming jobs for invoice, trade, sensor and CSV data on Spark.

The package is a set of plain functions over DataFrames:

* ``sources``   read message topics (Kafka or archived topic files), tables and files;
* ``functions`` column expressions: strict JSON decoding, UTF-8 text, strict time parsing;
* ``operators`` reusable transforms: windows, totals, deduplication, merges, quality rules;
* ``streaming`` Structured Streaming sinks: append, replace-whole, keyed upsert, resets;
* ``plans``     the jobs themselves, each a function ``(spark, tables_dir) -> DataFrame``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
