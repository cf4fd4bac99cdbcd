"""Input error type and required-column validation."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a job's input is missing or invalid."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `InputError` listing any required columns that are missing from `source`."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(
            f"{source} is missing required column(s): {', '.join(missing)}"
        )
