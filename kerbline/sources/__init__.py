"""Data sources and sinks: input tables, the paginated feed, stored tables and scratch space."""
