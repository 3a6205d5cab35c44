"""Data quality checks for the feed, the road layer and the warehouse tables."""
