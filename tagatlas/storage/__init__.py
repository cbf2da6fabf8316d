"""Shared storage for intermediate results and incrementally updated tables."""
