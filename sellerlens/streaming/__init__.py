"""Structured Streaming merges of newly landed feed files."""
