"""Structured Streaming jobs: classification with running counts."""
