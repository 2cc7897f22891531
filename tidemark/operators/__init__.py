"""Reusable DataFrame operators: the skew-safe nearest-in-time join and the size-checked broadcast."""
