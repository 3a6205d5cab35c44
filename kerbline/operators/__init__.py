"""Reusable DataFrame operators: deduplication, skew-safe joins, spatial joins and graph algorithms."""
