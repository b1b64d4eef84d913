"""Structured Streaming jobs that incrementally update the store's tables."""
