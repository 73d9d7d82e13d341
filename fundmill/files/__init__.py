"""Shared storage I/O: Parquet directories, scratch space and small control files."""
