"""Structured Streaming jobs that update warehouse tables as search hits and responses arrive."""
