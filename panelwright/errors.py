"""Exceptions for invalid requests and data problems."""

from collections.abc import Iterable


class RequestError(ValueError):
    """Raised when a request contains an unknown name or inconsistent options."""


class DataError(RuntimeError):
    """Raised when a valid request cannot be satisfied by the data."""


def require_known(
    kind: str, requested: Iterable[object], available: Iterable[object]
) -> None:
    """Raise ``RequestError``, listing the valid choices, if any ``requested`` name is not in ``available``."""
    choices = list(available)
    unknown = [name for name in requested if name not in choices]
    if unknown:
        raise RequestError(
            f"unknown {kind}: {', '.join(map(str, unknown))}; available: {', '.join(map(str, choices))}"
        )
