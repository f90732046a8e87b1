"""Exceptions for expected job failures."""

from py4j.protocol import Py4JJavaError


class LoadError(Exception):
    """Base class for errors that abort a job and leave its target unchanged."""


class SpecError(LoadError):
    """A configuration file, transfer spec or query is missing or invalid."""


class SchemaError(LoadError):
    """The actual columns do not match the declared schema."""


class MissingInputError(LoadError):
    """A required table, staged file or record is missing."""


class QualityGateError(LoadError):
    """A quality gate failed, so downstream work must not run."""


def get_error_message(error: Exception) -> str:
    """Return the first line of the error message, without the Java stack trace."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or type(error).__name__).strip().splitlines()[0]
