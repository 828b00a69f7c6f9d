"""Named jobs over the marketplace tables.

Each public job takes ``(spark, data_dir)`` and returns a lazy DataFrame (jobs
that store tables write them under the session's shared folder first). Jobs
with an exact answer carry reference SQL (a ``*_SQL`` constant beside them)
that the test suite runs in DuckDB over the same tables.
"""
