"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """A job's input is missing, partially written, malformed or conflicts with existing data."""
