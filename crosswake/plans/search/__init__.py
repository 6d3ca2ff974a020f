"""Queries for the collision search stages, reports and maps."""
