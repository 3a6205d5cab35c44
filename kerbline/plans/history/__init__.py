"""Incremental loads and load history."""
