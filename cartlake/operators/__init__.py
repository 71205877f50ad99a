"""Skew-resistant DataFrame transformations that avoid sending all rows for a key to a single task."""
