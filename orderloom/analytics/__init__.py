"""Sales and delivery metrics computed from the normalised tables."""
