"""Queries on the tracks and identities of individual vessels."""
