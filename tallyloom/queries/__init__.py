"""Predefined queries on a directory of input tables, each a function of (spark, tables_dir).

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the underlying
job directly to choose the paths. Where a query can be expressed in SQL, an accompanying ``*_SQL``
constant holds the DuckDB equivalent, and the tests compare the two results.
"""
