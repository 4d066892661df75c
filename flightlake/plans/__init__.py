"""Runnable queries and jobs.

Each query is a function of ``(spark, data_dir)`` that reads the lake's
tables from ``data_dir`` and returns a DataFrame; jobs take explicit input
and output locations. Reference SQL next to a query states the same result
in plain SQL over the same tables and is used by the test suite.
"""
