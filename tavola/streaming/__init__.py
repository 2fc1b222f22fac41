"""Structured Streaming jobs over the bus and the request logs."""
