"""Structured Streaming jobs that incrementally update stored tables while load tests run."""
