"""Structured Streaming ingest of the paged feed."""
