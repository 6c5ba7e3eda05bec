"""Incremental jobs on Structured Streaming with checkpoints."""
