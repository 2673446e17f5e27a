"""Structured Streaming jobs over arriving report tables."""
