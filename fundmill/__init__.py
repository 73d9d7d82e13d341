"""Fundmill: Spark pipelines that turn raw investment data into conformed tables, a star schema and marts."""

__version__ = "0.1.0"
