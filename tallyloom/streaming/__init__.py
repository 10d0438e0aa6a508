"""Structured Streaming jobs that update results incrementally as new files arrive."""
