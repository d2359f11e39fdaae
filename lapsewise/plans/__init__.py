"""Runnable jobs, grouped by domain.

Every job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory of raw
Parquet tables or a warehouse. Jobs that write output also take ``target``, the warehouse to write to;
if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
