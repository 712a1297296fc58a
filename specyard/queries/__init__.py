"""Predefined queries over a directory of landed tables. Each is a function ``(spark, data_dir) -> DataFrame``.

Queries that run a job use new locations and tables in the shared scratch directory and return the job's output,
previewing its result on real data without modifying production targets. The ``*_sql`` modules define equivalent
DuckDB SQL queries, and the tests compare the results of both implementations.
"""
