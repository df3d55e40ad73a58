"""Ready-to-run jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the named
tables under ``data_dir`` and returns its result lazily where it can.  Jobs
with a SQL statement of the same result keep it beside them as a module
constant ending in ``_SQL``; it is written for DuckDB over views named like
the tables and serves as an independent check of the Spark plan.
"""
