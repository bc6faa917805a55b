"""Spark SQL expression builders.

These functions take and return SQL strings. A feature table needs a few thousand expression nodes: a SQL string is
sent to the JVM in one call, whereas building the equivalent tree of ``Column`` objects takes seconds.
"""
