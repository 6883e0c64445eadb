"""Structured Streaming forms of the change-feed and routine jobs."""
