"""Structured Streaming versions of the daily report."""
