"""End-to-end jobs. Each takes ``(spark, data_dir, settings)``, reads its tables, writes its outputs and returns its result.

A ``<topic>_sql`` module next to a job module holds the DuckDB reference queries that the tests compare those jobs against.
"""
