"""Saved SQL queries shipped with the library; users edit copies or pass their own files."""
