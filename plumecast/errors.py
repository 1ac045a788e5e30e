"""Custom exceptions raised by jobs."""


class PlumecastError(Exception):
    """Base class for errors raised when a job cannot run with the given inputs."""


class MissingInputError(PlumecastError):
    """A required table, file, model or setting does not exist."""


class SchemaError(PlumecastError):
    """An input is missing a declared column, or the column has an incompatible type."""


class ModelError(PlumecastError):
    """A model is incomplete, its components are incompatible, or its training diverged."""


class NoSequencesError(PlumecastError):
    """No city has enough rows to build a training sequence."""

    def __str__(self) -> str:
        return "no city has enough rows for a training sequence; check the period and the window length"
