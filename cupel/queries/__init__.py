"""Predefined jobs that run on a dataset directory containing one ``<table>.parquet`` per table.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is read-only; jobs that write
tables use a new lake under the session's shared directory. Where a result can be expressed in plain SQL,
a DuckDB reference query is defined next to the job, and the tests compare the two.
"""
