"""Structured Streaming jobs that incrementally update tables as archive files arrive."""
