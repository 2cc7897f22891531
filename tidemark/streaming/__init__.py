"""Structured Streaming versions of the feed, notice extraction and audit sync."""
