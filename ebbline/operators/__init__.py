"""Composable DataFrame transformations. Rows are always matched by key, never by position."""
