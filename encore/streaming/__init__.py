"""Structured Streaming jobs over the arriving raw event log."""
