"""Predefined jobs for a car catalogue, each a function that takes ``(spark, folder)``.

The jobs apply the generic operators to the tables declared in ``dataset``. Each module has a
matching ``*_sql`` module with the DuckDB reference queries that the tests compare results against.
"""
