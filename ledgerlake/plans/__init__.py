"""Predefined analyses, each a function that takes a SparkSession and a directory of tables.

A plan reads its tables, runs a job with default parameters and returns the result. Plans that
write data take an optional ``output`` directory, which defaults to scratch space.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding plans. The tests compare
their results.
"""
