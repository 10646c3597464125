"""Structured Streaming jobs that incrementally update tables as downloads and feed records arrive."""
