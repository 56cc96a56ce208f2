"""Structured Streaming jobs that incrementally update tables from responses and fetches."""
