"""Structured Streaming jobs, sinks and query lifecycle management."""
