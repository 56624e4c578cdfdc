"""Reading and publishing Parquet tables."""
