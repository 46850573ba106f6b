"""Record schemas, file readers, sinks and storage utilities."""
