"""Data I/O: table schemas, Parquet and CSV readers, exports and stored tables."""
