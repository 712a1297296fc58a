"""Data sources: the web service or its log, JSON files, and the landed Parquet tables."""
