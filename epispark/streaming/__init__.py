"""Structured Streaming jobs: report ingest and serving-table refresh."""
