"""Reusable DataFrame transformations. None of them modifies the session configuration."""
