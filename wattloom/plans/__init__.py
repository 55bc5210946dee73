"""Batch jobs and reports.

Functions taking ``(spark, data_dir)`` are predefined queries over a directory of input tables.
Queries that write output are thin wrappers around jobs that take DataFrames and paths, and they
write to a new directory under ``spark.checkpoint.dir``.
"""
