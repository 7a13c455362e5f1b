"""Structured Streaming jobs that incrementally update tables as polls arrive."""
