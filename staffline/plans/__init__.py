"""Composed plans: hiring reports, historical loads, request ingest, snapshots."""
