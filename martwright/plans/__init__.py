"""Batch jobs and reports, grouped by domain.

Each job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of Parquet
exports, a lake or a JDBC URL. Jobs that write tables also take a ``target`` lake. A ``.sql`` file
named after a job holds its reference implementation, and the tests compare the two results.
"""
