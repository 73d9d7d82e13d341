"""Monitoring of job runs and source data contracts."""
