"""Restartable Structured Streaming jobs that keep serving tables up to date."""
