"""Structured Streaming jobs that handle late data and recover from restarts."""
