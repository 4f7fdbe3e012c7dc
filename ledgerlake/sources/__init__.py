"""Data sources and sinks: Parquet tables, relational databases and message topics."""
