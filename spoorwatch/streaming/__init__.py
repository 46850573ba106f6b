"""Rule evaluation on Structured Streaming and replay of stored tables as streams."""
