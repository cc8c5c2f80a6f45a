"""Streaming jobs that incrementally update tables from the feed."""
