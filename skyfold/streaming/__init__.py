"""Structured Streaming jobs that keep published outputs current as files arrive."""
