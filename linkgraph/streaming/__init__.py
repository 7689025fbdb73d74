"""Structured Streaming jobs over the link change log."""
