"""Batch jobs, grouped by topic.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains the Parquet exports, and returns a
DataFrame. Its transformation is a function in the same module that takes DataFrames or ``Tables``.
The ``.sql`` files are independent DuckDB reference implementations; the tests compare the results.
"""
