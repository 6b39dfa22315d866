"""Structured Streaming jobs that take in each landed monthly trip file exactly once."""
