"""Data sources: the live API, landed pages, their records and the stored tables."""
