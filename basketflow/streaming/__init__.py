"""Structured Streaming ingest of the raw purchase line stream."""
