"""Structured Streaming consumers of the tick feed that handle arbitrarily late data."""
