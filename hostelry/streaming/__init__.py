"""Structured Streaming ingest of the incoming feeds."""
