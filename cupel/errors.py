"""Job-level errors that fail one job without blocking the others."""


class JobError(ValueError):
    """Raised when a job cannot run with its configuration or input table."""


class TableExistsError(JobError):
    """Raised when a write in ``error`` mode targets an existing table."""
