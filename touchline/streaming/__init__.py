"""Structured Streaming versions of the results, cards and load jobs."""
