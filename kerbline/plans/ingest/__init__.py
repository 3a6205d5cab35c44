"""Ingest the traffic feed and the road layer into the raw tables."""
