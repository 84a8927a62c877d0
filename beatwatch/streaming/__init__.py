"""Structured Streaming jobs that update tables incrementally as deliveries and downloads arrive."""
