"""Structured Streaming variants of ingest, validation, totals and alerts."""
