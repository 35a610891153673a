"""Models trained on historical shop data and evaluated on held-out data."""
