"""Payment monitoring: detection rules and jobs for large and high-frequency transactions."""
