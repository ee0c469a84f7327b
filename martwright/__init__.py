"""Retail analytics on Spark: snapshot loads, marts, audits, site planning and forecasts.

``sources`` reads and writes tables, ``functions`` contains column expressions, ``operators``
contains generic DataFrame algorithms, and ``plans``, ``streaming`` and ``models`` contain the jobs
built on them.
"""

__version__ = "0.1.0"
