"""Errors and warnings that the library raises."""


class TablewrightError(Exception):
    """Base class of every error raised by the library."""


class ConfigError(TablewrightError, ValueError):
    """A configuration is incomplete, inconsistent or unsupported."""


class MissingRelationError(TablewrightError, LookupError):
    """The named table or view does not exist in the warehouse."""


class ConcurrentWriteError(TablewrightError):
    """Another writer changed a table after this load had opened it. The load was discarded."""


class SchemaMismatchError(TablewrightError):
    """Two schemas that must match differ in column names or types."""


class ContractError(SchemaMismatchError):
    """A model's schema does not match its declared contract."""


class SchemaDriftError(SchemaMismatchError):
    """A batch's schema does not match the target table's schema."""


class BadDataError(TablewrightError):
    """A load was rejected because of invalid data. The target table is unchanged."""


class UnreadableFileError(BadDataError):
    """A source's patterns match files that Spark would skip because of their names."""

    def __init__(self, directory: str, paths: list[str]):
        super().__init__(
            f"Spark does not list names that start with a dot or an underscore; rename or exclude "
            f"{len(paths)} files under {directory}: {', '.join(paths[:10])}"
        )


class ConstraintError(BadDataError):
    """A load violates a column's NOT NULL constraint."""


class UnsupportedConstraintWarning(UserWarning):
    """A declared constraint is neither enforced nor recorded."""
