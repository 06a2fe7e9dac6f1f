"""Structured Streaming jobs over purchase lines landing as files."""
