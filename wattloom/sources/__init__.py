"""Batch and streaming readers for Parquet tables, topics and CSV files."""
