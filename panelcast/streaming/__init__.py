"""Structured Streaming jobs over the contract feed."""
