"""Structured Streaming jobs over arriving landed pages."""
