"""Data quality checks for fetched records, stored keys, and drift between source and stored data."""
