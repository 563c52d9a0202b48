"""Apply JSON-style overrides to nested settings dataclasses."""

import dataclasses
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from numbers import Number
from types import UnionType
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

Record = TypeVar("Record")


def apply_overrides(settings: Record, overrides: Mapping[str, Any]) -> Record:
    """Return a copy of a settings dataclass with the overrides applied.

    Nested dataclasses are merged recursively; lists and mappings are replaced entirely.
    An unknown field or a value of the wrong type raises ``ValueError``, so typos are not silently ignored.
    """
    hints = _get_field_hints(type(settings), overrides)
    changes = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        is_nested = dataclasses.is_dataclass(current)
        changes[name] = (
            apply_overrides(current, value)
            if is_nested
            else _convert_value(value, hints[name])
        )
    return dataclasses.replace(settings, **changes)


def _get_field_hints(dataclass_type: type, values: Mapping[str, Any]) -> dict[str, Any]:
    hints = get_type_hints(dataclass_type)
    unknown_fields = sorted(set(_check_type(values, dict)) - set(hints))
    if unknown_fields:
        raise ValueError(
            f"{dataclass_type.__name__} has no setting named {', '.join(unknown_fields)}"
        )
    return hints


def _convert_value(value: Any, hint: Any) -> Any:
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is UnionType:
        return None if value is None else _convert_value(value, type_args[0])
    if origin is tuple:
        return tuple(
            _convert_value(item, type_args[0]) for item in _check_type(value, list)
        )
    if origin is Mapping:
        return {
            key: _convert_value(item, type_args[1])
            for key, item in _check_type(value, dict).items()
        }
    if dataclasses.is_dataclass(hint):
        hints = _get_field_hints(hint, value)
        try:
            return hint(
                **{
                    name: _convert_value(item, hints[name])
                    for name, item in value.items()
                }
            )
        except TypeError as exc:
            raise ValueError(str(exc)) from exc
    if hint in (date, datetime):
        return hint.fromisoformat(_check_type(value, str))
    if hint is Decimal:
        return Decimal(str(_check_type(value, Number)))
    return _check_type(value, hint)


def _check_type(value: Any, expected_type: type) -> Any:
    if not isinstance(value, expected_type):
        raise ValueError(
            f"expected a setting of type {expected_type.__name__.lower()}, got {value!r}"
        )
    return value
