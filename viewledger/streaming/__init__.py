"""Structured Streaming jobs that keep tables up to date, including with late-arriving data."""
