"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write data take an optional ``output`` directory, defaulting to a new one under ``spark.checkpoint.dir``.
Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
