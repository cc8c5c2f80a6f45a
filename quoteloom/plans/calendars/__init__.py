"""Holidays, the session grid, and per-symbol grid alignment."""
