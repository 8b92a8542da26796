"""Structured Streaming jobs over the raw change feed."""
