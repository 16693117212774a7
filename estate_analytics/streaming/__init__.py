"""Structured Streaming forms of the ingest and search jobs."""
