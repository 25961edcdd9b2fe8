"""Structured Streaming jobs: the request inbox and incremental sales tables."""
