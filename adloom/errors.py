"""Exceptions that callers may want to handle separately."""


class SchemaMismatch(ValueError):
    """A declared column is missing from a table or has the wrong type."""


class DataCheckFailed(RuntimeError):
    """The rows written by a job failed its data quality check."""


class VersionUnavailable(LookupError):
    """The requested version of a table has expired or was never published."""


class HistoryWouldBeLost(ValueError):
    """A job tried to replace a table whose earlier versions can still be read."""


class AccessDenied(PermissionError):
    """A recipient requested a resource that is not shared with it."""
