"""Structured Streaming jobs: the same transforms as batch, run in micro-batches."""
