"""The jobs.  Each public job is a function ``(spark, tables_dir) -> DataFrame`` that reads
the named input tables under ``tables_dir`` and writes whatever tables it keeps under the
session's shared work folder (``spark.checkpoint.dir``)."""
