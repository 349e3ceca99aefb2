"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``_sql`` module is a reference implementation of the corresponding job module in plain DuckDB
SQL and is not designed to scale. The tests compare the results of the two.
"""
