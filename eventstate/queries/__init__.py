"""Predefined jobs and reports over a data directory. Each takes ``(spark, data_dir)``.

A data directory contains one ``<table>.parquet`` per table in :mod:`eventstate.model` and is
read-only: jobs that write use a working copy in the shared checkpoint directory.

Most queries have a matching ``*_SQL`` constant: a DuckDB reference query that implements the rules
directly, without the library's optimizations. The tests compare the two results.
"""
