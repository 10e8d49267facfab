"""Structured Streaming jobs over the county feed."""
