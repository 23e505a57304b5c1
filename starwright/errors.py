"""Exceptions for expected failures that callers can handle."""


class WarehouseError(Exception):
    """Base class for warehouse errors."""


class TableNotFound(WarehouseError):
    """A required table does not exist at the given location."""


class SchemaMismatch(WarehouseError):
    """A table is missing a column declared in its schema."""


class ConstraintViolation(WarehouseError):
    """A table violates its declared constraints, or a strict load found invalid rows."""


class ConcurrentWrite(WarehouseError):
    """Another process published to a store while this one was writing to it."""


class OutputInUse(WarehouseError):
    """An output location contains tables that the job would corrupt."""


class NoSharedFolder(WarehouseError):
    """The cluster has no shared directory configured for intermediate tables."""


class InvalidOptions(WarehouseError):
    """Build options conflict with each other or with those of the build being resumed."""
