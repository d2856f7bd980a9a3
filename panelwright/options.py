"""Parse job options from JSON values using the type hints in the job's signature."""

import collections.abc
import dataclasses
import inspect
import types
import typing
from collections.abc import Callable, Mapping

from panelwright.errors import RequestError, require_known


def parse_options(
    target: Callable, raw_options: Mapping[str, object]
) -> dict[str, object]:
    """Parse a job's keyword-only options or a request's fields, rejecting unknown, missing and mistyped ones."""
    parameters = inspect.signature(target).parameters
    is_request = dataclasses.is_dataclass(target)
    supported = {
        name: param
        for name, param in parameters.items()
        if is_request or param.kind is param.KEYWORD_ONLY
    }
    require_known(f"option of {target.__name__}", raw_options, supported)
    missing = [
        name
        for name, param in supported.items()
        if param.default is param.empty and name not in raw_options
    ]
    if missing:
        raise RequestError(f"{target.__name__} needs {', '.join(missing)}")
    return {
        name: _convert_value(value, supported[name].annotation, name)
        for name, value in raw_options.items()
    }


def _convert_value(value: object, hint: object, name: str) -> object:
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin in (types.UnionType, typing.Union):
        return _convert_value(
            value,
            next((arg for arg in type_args if _matches_type(value, arg)), type_args[0]),
            name,
        )
    if not _matches_type(value, hint):
        raise RequestError(f"option {name} cannot be {value!r}")
    if dataclasses.is_dataclass(hint):
        return hint(**parse_options(hint, value))
    if origin is collections.abc.Mapping:
        return {
            key: _convert_value(item, type_args[1], name) for key, item in value.items()
        }
    if origin is collections.abc.Sequence:
        return tuple(_convert_value(item, type_args[0], name) for item in value)
    return value


def _matches_type(value: object, hint: object) -> bool:
    origin = typing.get_origin(hint)
    if dataclasses.is_dataclass(hint) or origin is collections.abc.Mapping:
        return isinstance(value, dict)
    if origin is collections.abc.Sequence:
        return isinstance(value, list)
    return isinstance(value, (int, float) if hint is float else hint)
