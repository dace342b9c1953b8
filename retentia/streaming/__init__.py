"""Structured Streaming jobs over landed feed batches."""
