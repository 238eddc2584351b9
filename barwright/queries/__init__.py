"""Predefined queries over a folder of input tables.

Each query is a function that takes ``(spark, data_dir)`` plus keyword parameters. Queries that
write data use a scratch folder; use ``plans``, ``streaming`` and ``models`` for persistent output.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the query provides a DuckDB
reference implementation. It favors clarity over scalability, and the tests compare the query against it.
"""
