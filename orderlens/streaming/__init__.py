"""Structured Streaming ingestion of arriving extract files."""
