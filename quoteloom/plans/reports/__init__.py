"""Validation reports on the synchronized tables."""
