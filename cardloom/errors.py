"""Exceptions for expected job failures, with operator-facing messages."""


class CardloomError(Exception):
    """Base class for all cardloom exceptions."""


class ConfigurationError(CardloomError):
    """The job cannot run with the given session configuration or options."""


class MissingInputError(CardloomError, FileNotFoundError):
    """A required table, file, worksheet or manifest entry is missing."""


class MalformedInputError(CardloomError, ValueError):
    """An input file is truncated or not in the expected format."""


class UnmanagedOutputError(CardloomError, FileExistsError):
    """The output path contains data that this library did not write."""


class EmptyDatasetError(CardloomError, ValueError):
    """There are no rows to process."""


class MissingColumnError(CardloomError, ValueError):
    """A table is missing a required column."""


class HighCardinalityError(CardloomError, ValueError):
    """A column has too many distinct values for class labels, one-hot encoding or binning."""


class ModelLoadError(CardloomError, ValueError):
    """A saved model is missing, incomplete or corrupt."""
