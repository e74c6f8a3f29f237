"""Structured Streaming jobs over the action log and incoming bids."""
