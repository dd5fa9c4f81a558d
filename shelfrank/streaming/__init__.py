"""Structured Streaming jobs that update persisted tables with exactly-once semantics."""
