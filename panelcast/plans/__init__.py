"""Batch jobs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns its
result as a DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
