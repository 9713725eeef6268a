"""Structured Streaming jobs over landed lines and the ratings stream."""
