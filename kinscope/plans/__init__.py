"""Batch jobs that read a source, run operators and write persistent output."""
