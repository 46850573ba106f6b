"""Login patterns that analysts define as rows of a table."""
