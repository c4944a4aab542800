"""Data sources and sinks: topics, tables, Parquet directories and scratch space."""
