"""Structured Streaming jobs that process pages from a landing directory as they arrive."""
