"""Structured Streaming loaders: incremental headcount counts and feed ingestion."""
