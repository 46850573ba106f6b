"""Parse raw JSON broker messages into typed, validated events."""
