"""Readers and writers: input tables, the tick store, daily files and CSV."""
