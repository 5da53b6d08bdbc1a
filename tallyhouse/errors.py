"""Exception types that callers may want to handle separately."""

from __future__ import annotations


class TallyhouseError(Exception):
    """Base class of this library's errors."""


class UsageError(TallyhouseError, ValueError):
    """An argument is out of range or refers to something that does not exist."""


class VerificationError(TallyhouseError):
    """A job's output failed verification."""


class SchemaMismatchError(TallyhouseError):
    """A write was rejected because ``column`` is incompatible with the table schema."""

    def __init__(self, column: str, reason: str) -> None:
        super().__init__(f"column {column} {reason}")
        self.column = column


class VersionUnavailableError(TallyhouseError):
    """The table version was never written, or has expired."""


class WriteConflictError(TallyhouseError):
    """A write conflicted with the table's current state and was aborted without changing the table."""
