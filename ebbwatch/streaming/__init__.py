"""Structured Streaming jobs that incrementally update tables as files, prices and scores arrive."""
