"""The fair-price model, its baselines and its experiments."""
