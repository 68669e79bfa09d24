"""Structured Streaming jobs: the warehouse kept current as raw rows arrive."""
