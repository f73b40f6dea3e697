"""Structured Streaming jobs over session files and the subscriber change feed."""
