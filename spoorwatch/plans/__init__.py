"""Declarative pattern definitions, independent of the data they run on."""
