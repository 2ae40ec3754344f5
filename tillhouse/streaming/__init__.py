"""Structured Streaming jobs that update stored tables incrementally."""
