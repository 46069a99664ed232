"""Data quality checks and diagnostic reports for the raw data."""
