"""Composable DataFrame transformations that do not read any tables themselves."""
