"""Reports based on spatial joins between counts, roads and boundaries."""
