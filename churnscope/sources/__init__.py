"""Readers of the raw exports, ingest jobs with quarantine, and table writers."""
