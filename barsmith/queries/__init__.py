"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the input tables as ``NAME.parquet`` (see ``schemas.TABLES``) and is treated as read-only.
Queries that run a job write to a scratch directory and return the job's output from there.

Each ``*_sql`` module is a reference implementation of the matching query module in plain DuckDB SQL, without any
distributed execution logic. The tests compare the two.
"""
