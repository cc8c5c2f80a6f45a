"""Published tables, updated incrementally by recomputing only the data affected by new ticks."""
