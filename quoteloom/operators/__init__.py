"""DataFrame transformations for cleaning, resampling, alignment and validation."""
