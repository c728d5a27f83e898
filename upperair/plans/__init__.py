"""Pipelines (ingest, refresh) and the named jobs that run them over a table folder."""
