"""Rules for general application events."""
