"""Structured Streaming queries over the live feed and the scoring requests."""
