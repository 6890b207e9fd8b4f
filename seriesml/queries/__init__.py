"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or models use a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL, used as the reference in tests.
"""
