"""Table storage: atomic commits on plain Parquet, merges, quarantine and the run log."""
