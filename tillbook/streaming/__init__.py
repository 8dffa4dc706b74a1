"""Structured Streaming jobs over incoming pages, documents and change messages."""
