"""Reusable DataFrame transformations that work on any table with the required columns."""
