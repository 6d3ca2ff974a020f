"""Diagnostics for data quality and search configuration."""
