"""Metrics for the dashboard's cards, charts, table and filters."""
