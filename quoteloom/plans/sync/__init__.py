"""Time synchronization of watch-list pairs."""
