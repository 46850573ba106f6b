"""Skew-tolerant DataFrame operators for ordered events and graphs."""
