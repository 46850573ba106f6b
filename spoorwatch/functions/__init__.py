"""Column expressions: time arithmetic, event conditions, parsing and text rendering."""
