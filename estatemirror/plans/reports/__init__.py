"""Business reports on owners, buildings and accounts."""
