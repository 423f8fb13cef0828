"""Structured Streaming jobs that incrementally update tables as pages and rows arrive."""
