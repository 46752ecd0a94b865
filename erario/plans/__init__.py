"""Spark jobs, grouped by subject area.

Each subpackage provides DataFrame transformations and job entry points that take
``(spark, data_dir)``. Its ``sql`` module holds the DuckDB reference queries that specify those
jobs' output and supply the expected results in tests.
"""
