"""Structured Streaming jobs that update the incremental results as new files arrive."""
