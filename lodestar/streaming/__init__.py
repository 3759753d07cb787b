"""Structured Streaming versions of the event and order jobs."""
