"""User-facing exceptions raised by jobs."""


class DuebookError(Exception):
    """Base class for all Duebook exceptions."""


class MissingInputError(DuebookError):
    """Raised when a job's input is missing or contains no readable data."""


class IntegrityError(DuebookError):
    """Raised when a job's output violates a constraint, such as unique keys or matching counts."""
