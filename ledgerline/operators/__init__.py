"""Reusable relational operators composed from DataFrame calls."""
