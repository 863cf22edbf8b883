"""Batch jobs, organized into one package per subject area.

A job is a function of ``(spark, source)`` that returns a DataFrame. Jobs that write tables also
take ``output``. The adjacent ``.sql`` files are the equivalent DuckDB reference queries.
"""
