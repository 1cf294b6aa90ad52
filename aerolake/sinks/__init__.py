"""Data sinks: versioned Parquet tables, database tables and per-batch logs."""
