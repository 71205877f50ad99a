"""Models trained on cart data and evaluated on held-out data."""
