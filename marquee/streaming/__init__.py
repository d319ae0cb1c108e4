"""Structured Streaming jobs over the live rating feed."""
