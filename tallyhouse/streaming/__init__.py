"""Streaming jobs that update tables with exactly-once semantics, however late data arrives."""
