"""Batch jobs, organised by business area.

A job is a function ``job(spark, data_dir, ...)`` that reads its tables from ``data_dir`` and returns its result
as a DataFrame. Jobs that write tables also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each area's package lists its jobs in ``__all__``.
"""
