"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; the input is never
modified. The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
