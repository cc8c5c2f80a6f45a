"""Statistical models over synchronized prices, fitted for all pairs or symbols at once."""
