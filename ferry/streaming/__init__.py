"""Structured Streaming jobs over change logs, service events and landed files."""
