"""Structured Streaming ingest of landed feed files and running fraud alerts."""
