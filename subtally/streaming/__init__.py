"""Structured Streaming jobs that update tables as raw files arrive, without dropping late data."""
