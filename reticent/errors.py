"""Exceptions raised by jobs."""

from __future__ import annotations

from collections.abc import Sequence


class SchemaError(ValueError):
    """An input table is missing a declared column or has a column type mismatch."""


class InputChanged(RuntimeError):
    """A job was resumed with input that differs from the original run."""


class VerificationError(RuntimeError):
    """A job's output failed post-write verification."""


class AccessDenied(PermissionError):
    """A principal requested columns that it is not authorized to read."""

    def __init__(self, principal: str, object_name: str, columns: Sequence[str]):
        super().__init__(
            f"{principal} may not read {object_name}({', '.join(columns)})"
        )
        self.columns = list(columns)
