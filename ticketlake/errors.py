"""Exceptions for job failures that the user can act on."""


class TicketLakeError(Exception):
    """Base class for all errors explicitly raised by this package."""


class UsageError(TicketLakeError, ValueError):
    """A job was called with invalid arguments or unsuitable input."""


class MissingTableError(TicketLakeError):
    """An input table does not exist or has no data files."""


class CheckpointMismatchError(TicketLakeError):
    """A stream's checkpoint does not match its table or source; resuming would drop or duplicate rows."""


class VerificationError(TicketLakeError):
    """A job's written output does not reconcile with its input."""


class StorageError(TicketLakeError):
    """A file system operation failed, or no shared directory is configured."""
