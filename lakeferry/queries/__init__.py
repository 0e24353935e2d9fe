"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Where a result can be expressed in SQL, the equivalent DuckDB SQL is defined next to the query, and the tests
compare the two. See the README for a description of the tables.
"""
