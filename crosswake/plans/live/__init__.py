"""Streaming jobs, run on a replay of the archive."""
