"""Exceptions that callers can handle."""


class JobError(Exception):
    """A job could not run. No output was published."""


class OutputExistsError(JobError):
    """The output path already exists. Results are never overwritten."""


class InvalidCatalogError(JobError):
    """A catalog line has no valid price."""


class LoadConflictError(JobError):
    """The incoming rows for a load day differ from those already stored for that day."""


class SharedFolderError(JobError):
    """No shared directory for intermediate results is configured on the cluster."""
