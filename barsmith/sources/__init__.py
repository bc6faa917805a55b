"""Readers and writers for Parquet tables, CSV directory trees, sample sets, logs and scratch storage."""
