"""Data sources and sinks: Parquet tables, CSV and JSON files, and the warehouse."""
