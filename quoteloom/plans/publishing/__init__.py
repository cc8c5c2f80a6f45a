"""End-to-end dataset preparation and publishing."""
