"""I/O for Parquet tables, incoming CSV files, the table store and shared scratch storage."""
