"""Data I/O: table schemas, CSV and Parquet readers, and atomic publishing."""
