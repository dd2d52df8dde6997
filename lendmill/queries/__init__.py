"""Predefined queries over an extract. Each takes ``(spark, data_dir)`` and returns a DataFrame.

An extract is a directory of the bank's tables as ``<table>.parquet`` and is never modified. Queries
that run jobs or streams use a new warehouse in the shared directory and read their results back
from it. Any dates that a query depends on are additional, optional arguments.

Each query with an exact result has an equivalent DuckDB SQL query, written independently of the
Spark plan. The tests compare the two results.
"""
