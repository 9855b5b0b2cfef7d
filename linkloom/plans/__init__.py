"""Named queries over a directory of warehouse tables.

Each query is a function of ``(spark, tables)`` that returns a DataFrame. Queries that also write
files take an ``output`` directory, which defaults to a new scratch directory.
"""
