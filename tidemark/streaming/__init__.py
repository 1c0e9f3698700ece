"""Structured Streaming jobs over the lake listing as new object generations arrive."""
