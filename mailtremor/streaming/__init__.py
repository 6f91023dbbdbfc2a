"""Structured Streaming jobs that incrementally update results as emails arrive in a directory."""
