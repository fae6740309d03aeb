"""Structured Streaming jobs: the request log and payments read as streams."""
