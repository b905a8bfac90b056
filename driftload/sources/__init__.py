"""Data sources and sinks: landing folders, Parquet tables and databases."""
