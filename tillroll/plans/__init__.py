"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` is a
directory containing the tables defined in ``tillroll.model``. Jobs that write tables also accept
``output_dir``, which defaults to a new directory in scratch storage.

If a job's result can be expressed in SQL, a DuckDB query of the same name is next to its module.
"""
