"""Readers and writers: source tables, envelopes, result dumps, destination sheets, exports."""
