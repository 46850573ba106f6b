"""Text archives of raw records."""
