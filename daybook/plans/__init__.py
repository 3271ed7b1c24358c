"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables use a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB
reference SQL that the tests use to verify the results of the corresponding Spark module.
"""
