"""Structured Streaming jobs: answer lookups and keep counts current as files arrive."""
