"""Predefined queries. Each takes a SparkSession and a ``Dataset`` folder and returns a DataFrame.

Queries that run a job use a temporary warehouse; call the job in ``plans`` or ``streaming``
directly to persist its tables. Queries expressible in SQL have a DuckDB reference implementation
in an adjacent ``<NAME>_SQL`` constant, and the tests compare the two results.
"""
