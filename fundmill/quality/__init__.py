"""Data quality: quarantine reporting and replay, registered rules, profiling and reconciliation."""
