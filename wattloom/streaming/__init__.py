"""Structured Streaming jobs.

Each job is a :class:`~wattloom.streaming.job.StreamJob` with a companion ``(spark, data_dir)``
function that runs it on an input table in a new working directory and returns its output.
"""
