"""Structured Streaming jobs on the change feed and the response log."""
