"""Market analytics as DataFrame transformations that do not write to target tables."""
