"""Structured Streaming ingest and live views over monitor samples."""
