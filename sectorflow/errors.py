"""Exceptions that callers are expected to handle."""


class SectorflowError(Exception):
    """Base class for all sectorflow exceptions."""


class RefusedInput(SectorflowError, ValueError):
    """A request, schedule, mapping or file is invalid; the message gives the reason."""


class StatementFailed(SectorflowError):
    """A SQL file could not be read, planned or executed."""


class ConcurrentCommit(SectorflowError):
    """Another writer committed first; nothing was changed and the operation is safe to retry."""
