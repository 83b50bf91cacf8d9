"""Readers of the surveillance tables and files, and the sinks jobs write to."""

from epispark.sources.tables import read_table, TABLES

__all__ = ["read_table", "TABLES"]
