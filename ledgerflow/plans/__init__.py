"""Named queries. Each takes a SparkSession and a store directory and returns a DataFrame.

The directory also holds the raw ``inbox_files`` and ``market_feed`` tables. Queries never modify
it: ingestion and maintenance queries write to a working copy and return what they wrote. To
persist changes to a store, call the function in :mod:`ledgerflow.jobs` that the query wraps.

The ``sql/`` subpackage contains DuckDB SQL reference implementations of most queries.
"""
