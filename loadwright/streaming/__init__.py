"""Streaming ingestion from source tables to target tables with exactly-once semantics."""
