"""Structured Streaming versions of the response jobs."""
