"""Reports and batch jobs, organized into one package per domain.

In each package, the domain modules contain DataFrame transformations. ``queries`` runs them on
the tables in a data directory, and ``sql`` provides equivalent DuckDB queries that the tests use
as reference implementations.
"""
