"""Structured Streaming jobs that keep running counts while clusters arrive."""
