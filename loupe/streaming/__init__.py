"""Structured Streaming jobs over a feed of received lines."""
