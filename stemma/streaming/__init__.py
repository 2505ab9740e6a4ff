"""Incremental ingestion of registry rows and archives with Structured Streaming."""
