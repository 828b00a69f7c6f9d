"""Readers and loaders: typed access to the raw tables, CSV ingest and reloads."""

from orderlens.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
