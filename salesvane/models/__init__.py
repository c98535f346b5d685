"""Machine learning models and their evaluation on held-out orders."""
