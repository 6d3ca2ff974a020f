"""Vessel encounters beyond the single most likely collision."""
