"""Structured Streaming jobs over answers as they land."""
