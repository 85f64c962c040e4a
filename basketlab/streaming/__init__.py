"""Structured Streaming jobs that incrementally update baskets, counts and models from new files."""
