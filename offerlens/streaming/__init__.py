"""Structured Streaming jobs over the account event log."""
