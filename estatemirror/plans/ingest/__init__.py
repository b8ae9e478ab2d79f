"""Ingestion of API responses into records: pagination, extraction and export."""
