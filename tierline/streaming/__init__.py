"""Continuous appends into a managed table with Structured Streaming."""
