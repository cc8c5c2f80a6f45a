"""Resampling ticks to bars."""
