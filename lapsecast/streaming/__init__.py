"""Structured Streaming jobs that incrementally update stored results as new data arrives."""
