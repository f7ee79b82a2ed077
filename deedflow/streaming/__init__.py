"""Structured Streaming jobs: archive file stream, sales and stats over the raw table, and stage
metrics over the run log."""
