"""Runnable jobs, ingest and report writers."""
