"""Column expressions, all independent of the Spark session time zone."""
