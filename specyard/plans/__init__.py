"""Batch jobs. Each takes locations and tables, writes its output and returns summary counts."""
