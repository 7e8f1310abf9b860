"""Data quality checks and audits for feed data and merge results."""
