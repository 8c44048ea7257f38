"""Predefined queries over a data directory containing one ``NAME.parquet`` per table.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write output use a new directory under
``spark.checkpoint.dir``. A ``*_sql`` module next to a query module provides the equivalent DuckDB SQL,
which the tests use to compute the expected results.
"""
