"""Streaming jobs that maintain live tables, and their SQL definitions."""
