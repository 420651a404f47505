"""Data quality checks for computed metrics and raw sources."""
