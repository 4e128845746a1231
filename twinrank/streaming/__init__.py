"""Structured Streaming jobs that keep tables, indexes and answers up to date."""
