"""Structured Streaming ingest of exported text lines."""
