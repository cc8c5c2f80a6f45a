"""Tick store ingestion and maintenance."""
