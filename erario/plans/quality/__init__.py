"""Data quality checks and monitoring for source feeds and stored tables."""
