"""Predefined queries over a directory of churn tables. Each takes ``(spark, data_dir)``.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``, unless an output location is
passed as the third argument. ``data_dir`` is never modified.
The ``*_sql`` modules contain equivalent DuckDB SQL queries that the tests use as a reference.
"""
