"""Structured Streaming jobs over the live frame feed."""
