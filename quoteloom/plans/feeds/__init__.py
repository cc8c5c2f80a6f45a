"""Health checks and profiling of the broker's feeds."""
