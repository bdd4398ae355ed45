"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run an end-to-end job write its tables to a new scratch folder; to keep the tables, call the
job in :mod:`halfstar.plans` or :mod:`halfstar.streaming` directly. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
