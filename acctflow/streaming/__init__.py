"""Incremental versions of the snapshot and the log monitors (Structured Streaming)."""
