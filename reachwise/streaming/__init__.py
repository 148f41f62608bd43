"""Incremental engagement feeds with Structured Streaming."""
