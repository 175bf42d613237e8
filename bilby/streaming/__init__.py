"""Structured Streaming versions of log ingestion and hourly topic volume."""
