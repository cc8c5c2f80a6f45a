"""Feed cleaning and spike filter analysis."""
