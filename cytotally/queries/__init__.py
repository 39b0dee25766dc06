"""Entry points that expose each job as a function of ``(spark, data_dir)`` with default parameters.

``data_dir`` is either a store or a directory with one ``<table>.parquet`` per table. It is read-only:
jobs write to a new store in the session's scratch directory. Use `cytotally.plans` to choose the store.

Each ``*_SQL`` constant is a DuckDB SQL reference implementation that the tests compare its query against.
"""
