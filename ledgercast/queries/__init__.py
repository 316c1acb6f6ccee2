"""Predefined queries. Each takes a Spark session and the directory containing the input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``; the jobs in :mod:`ledgercast.plans` and
:mod:`ledgercast.streaming` do the same work in a directory of your choice. Each module has a ``*_sql`` counterpart
with equivalent DuckDB SQL, and the tests compare their results.
"""
