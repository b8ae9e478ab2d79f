"""Exceptions for errors that the caller can fix."""


class UsageError(RuntimeError):
    """Raised when a setting is missing or an argument refers to something that does not exist."""
