"""Structured Streaming forms of request ingest and of the quarterly report."""
