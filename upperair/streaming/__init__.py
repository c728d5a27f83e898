"""Incremental ingest and live boards on Structured Streaming."""
