"""Structured Streaming jobs that keep the study's tables current as activity loads arrive."""
