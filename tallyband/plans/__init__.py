"""Business logic, with one package per domain.

In each package, ``queries`` runs the transformations on the tables in a data directory, and ``duckdb_sql``
provides the reference SQL implementations that the tests compare against.
"""
