"""Validation, ingestion and archiving of delivered CSV files."""
