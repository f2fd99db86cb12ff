"""Predefined queries over a directory of marketplace tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output to a new
directory under ``spark.checkpoint.dir`` and read the result back from there. Each module's companion ``*_sql`` module
computes the same results in DuckDB SQL, as an independent check.
"""
