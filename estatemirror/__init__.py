"""Replicate a property management CRM from a paginated JSON API into validated tables with Spark."""

__version__ = "0.1.0"
