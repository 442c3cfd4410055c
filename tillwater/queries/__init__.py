"""Predefined jobs over a dataset folder, each a function ``(spark, folder) -> DataFrame``.

Jobs that write data use a new lakehouse under ``spark.checkpoint.dir``. Each module has a matching
``*_sql`` module with equivalent DuckDB queries that the tests use as a reference.
"""
