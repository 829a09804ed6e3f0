"""Structured Streaming jobs over the inbound batch and till-log tables."""
