"""Structured Streaming jobs: running customer state and request scoring."""
