"""Structured Streaming jobs that update output tables incrementally and resume from checkpoints."""
