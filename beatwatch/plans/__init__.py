"""Batch jobs. Each reads stored tables, writes under an output root and returns a report."""
