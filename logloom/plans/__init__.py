"""Predefined queries over a directory of the standard tables (``schemas.TABLES``).

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. If its job reads raw files, the query first
restores them from the archive tables. Files and outputs are written to scratch space, which is kept until the
application exits.

Where a query can be expressed in SQL, the ``<NAME>_SQL`` constant next to it is a reference implementation in DuckDB's
dialect. It is written for clarity rather than scale, and the tests compare the query's result against it.
"""
