"""Pair discovery and common structure analysis across the symbol universe."""
