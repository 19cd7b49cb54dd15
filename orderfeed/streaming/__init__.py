"""Structured Streaming jobs on the order topic."""
