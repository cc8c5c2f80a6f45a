"""Signals and models for the watch list pairs."""
