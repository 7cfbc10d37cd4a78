"""Structured Streaming jobs over the sales feed, the call log and the change feed."""
