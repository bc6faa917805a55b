"""Errors raised by the jobs."""


class DataError(ValueError):
    """Raised when data violates a constraint a job relies on, so the job fails instead of writing incorrect output."""
