"""Exceptions raised by jobs when data fails validation."""


class DataError(Exception):
    """Base exception for data that can't be loaded or published as is."""


class SchemaMismatchError(DataError):
    """Raised when columns or types don't match the table's declared schema."""


class RejectedLineError(DataError):
    """Raised when a strict load encounters a line that is not a valid JSON document."""


class DuplicateKeyError(DataError):
    """Raised when a column that must be unique contains duplicate values."""
