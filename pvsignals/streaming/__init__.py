"""Incremental ingest of newly landed archives with Structured Streaming."""
