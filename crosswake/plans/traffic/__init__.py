"""Queries on traffic and risk by location, port and route."""
