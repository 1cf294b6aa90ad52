"""Batch jobs.

Each module defines DataFrame and table operations, plus ``job(spark, data_dir)`` entry points that run them on a
data directory. A sibling ``*_sql`` module provides equivalent DuckDB queries that the tests compare results against.
"""
