"""Structured Streaming jobs over landed raw batches."""
