"""Structured Streaming jobs over the readings table."""
