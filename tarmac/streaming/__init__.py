"""Structured Streaming jobs: raw rows cleaned into an append-only silver sink,
running monthly counts, and per-file processing in arrival order."""
