"""Structured Streaming jobs that keep report tables current as raw feed files land."""
