"""Built-in jobs that run on a directory of landed vendor tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist data write to a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``_sql`` module of equivalent
DuckDB queries, which the tests use as reference implementations.
"""
