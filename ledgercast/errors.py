"""Exceptions that callers are expected to handle."""


class LedgercastError(Exception):
    """Base class for exceptions explicitly raised by this library."""


class ConfigurationError(LedgercastError, ValueError):
    """An option or Spark setting is missing or invalid."""


class MissingInputError(LedgercastError):
    """A required file, table, column or model is missing or empty."""


class SizeLimitError(LedgercastError):
    """Data replicated to every task exceeds its size limit."""


class IngestionFailedError(LedgercastError):
    """Every request in an ingestion run failed."""
