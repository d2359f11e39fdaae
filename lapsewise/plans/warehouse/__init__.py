"""Building and testing the whole warehouse."""
