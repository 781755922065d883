"""Predefined analytical queries on the insurer's tables. Each takes ``(spark, data_dir)``.

Queries that write data use temporary storage, which lasts for the lifetime of the application. To
persist output, call the jobs in ``uptake.plans`` and ``uptake.streaming`` with your own folders.

Modules ending in ``_sql`` hold equivalent DuckDB SQL queries that the tests use as a reference.
"""
