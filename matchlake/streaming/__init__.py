"""Structured Streaming ingestion of landing match responses."""
