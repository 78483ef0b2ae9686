"""Predefined queries. Each takes a session and a data directory, uses the default settings and returns a DataFrame.

The directory holds the tables described in ``queries.tables``. Queries that run a full job write its output
to a scratch directory; to persist that output, call the job in ``plans`` or ``streaming`` with a path.
Queries expressible in SQL have an equivalent DuckDB statement in an adjacent constant, and the tests compare the two.
"""
