"""Structured Streaming: running aggregates, their update-log sink and the streaming jobs."""
