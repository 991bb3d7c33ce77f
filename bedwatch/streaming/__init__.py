"""Structured Streaming jobs over the topic of bed readings."""
