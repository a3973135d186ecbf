"""Built-in analytical queries over a directory of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir`` contains
``<table>.parquet`` for the schemas in :mod:`riskloom.sources.layouts`. Queries that run a job write its
output to a scratch directory; call the job directly to keep that output.

A query module's companion ``*_sql`` module provides straightforward reference implementations in
DuckDB SQL, and the tests compare the two.
"""
