"""Intermediate results and persistent tables on the shared file system."""
