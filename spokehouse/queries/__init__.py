"""Ready-made queries. Each takes a session and a folder of source tables and returns its result.

A query that has to store tables does so in a new warehouse in the session's scratch folder. The
``*_sql`` modules state the same results in DuckDB's SQL, as an independent check.
"""
