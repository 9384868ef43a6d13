"""Data sources and sinks: Parquet tables, CSV and R files, and SQL databases."""
