"""Exceptions that jobs raise instead of publishing incorrect results."""


class FaretideError(Exception):
    """Base class of the errors raised by this library."""


class SchemaError(FaretideError):
    """A declared column is missing from a table or has the wrong type."""


class DataQualityError(FaretideError):
    """The data failed a quality check that must pass before anything is published."""


class StorageError(FaretideError):
    """A stored table is missing, or there is no safe location to write to."""


class ConvergenceError(FaretideError):
    """An iterative fit did not converge within the maximum number of iterations."""
