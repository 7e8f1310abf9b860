"""Time-series analyses: rolling means, gaps, episodes and forecast revisions."""
